"""Labelled lines for the recogniser of private numbers.

All names and numbers are made up for training.  ``[kind:words]`` marks private
words; the digits stand for any others of the same form.
"""

EXAMPLES = (
    "call me at [phone_number:555 0142] after six",
    "you can call [phone_number:020 7946 0018] any time",
    "phone: [phone_number:(555) 010-4477] or write",
    "my phone number is [phone_number:555-010-2231] thanks",
    "tel. [phone_number:030 901820] for questions",
    "tel [phone_number:01 23 45 67 89] le matin",
    "mobile [phone_number:07700 900123] until noon",
    "fax: [phone_number:555-0199] attn sales",
    "ruf mich an unter [phone_number:0171 2345678] heute",
    "Telefon: [phone_number:089/1234567] werktags",
    "Handy [phone_number:0160 1112223] immer",
    "téléphone [phone_number:06 12 34 56 78] ou",
    "portable: [phone_number:06.12.34.56.78] merci",
    "teléfono [phone_number:91 123 45 67] por la tarde",
    "móvil: [phone_number:612 345 678] siempre",
    "text [phone_number:555.010.7788] to join",
    "social security number [id_number:078-05-1120] on file",
    "her SSN is [id_number:219-09-9999] and",
    "ssn: [id_number:457-55-5462] verified",
    "passport no. [id_number:C01X00T47] issued in",
    "passport number [id_number:925665416] expires",
    "Reisepass [id_number:C4VPYHJ90] gültig",
    "numéro de passeport [id_number:12AB34567] valable",
    "pasaporte [id_number:XDA123456] vigente",
    "DNI [id_number:12345678Z] de la",
    "IBAN [id_number:DE89 3704 0044 0532 0130 00] bei der Bank",
    "iban: [id_number:FR7630006000011234567890189] pour le virement",
    "transfer to IBAN [id_number:GB29NWBK60161331926819] today",
    "driver license [id_number:D1234567] renewed",
    "born on [birth_date:12/04/1987] in the town",
    "he was born on [birth_date:12/04/1987] and lives",
    "who was born on [birth_date:1987-04-12] as a twin",
    "children born on [birth_date:12/04/1987] were",
    "born [birth_date:1987-04-12] and raised",
    "date of birth: [birth_date:04.12.1987] as stated",
    "DOB [birth_date:12/04/87] on the form",
    "geboren am [birth_date:12.04.1987] in der Stadt",
    "né le [birth_date:12/04/1987] à la ville",
    "nacido el [birth_date:12/04/1987] en la ciudad",
    "the meeting on 12/04/2019 was long",
    "released 2019-04-12 under version 2.0.1 of the code",
    "it was 2019-04-12 and they left",
    "dated 2019-04-12 as filed",
    "since 12/04/2019 the shop is open",
    "until 12.04.2019 only",
    "am 12.04.2019 war es so weit",
    "le 12/04/2019 la ville",
    "el 12/04/2019 en la plaza",
    "in 1987 there were 120 of them",
    "born in 1987 to a family of 5",
    "version 3. The next",
    "licensed under CC BY-NC 4.0. See below",
    "License, Version 2.0",
    "about 555 people came to see 20 shows",
    "it cost 1,200.50 in 1999 and 30% more",
    "the order 4455667788990011 was sent with 3 items",
    "a number 4898948898070326032 with no meaning",
    "9807915762804490 stands alone here",
    "the digits 4455667788990011 4455667788990012 follow each other",
    "so 2353820953013749 4550997810720808 and more",
    "id = 4455 and token = \"dfd1944d2e84f15e89902e34b677eb5a8a7d42a\" in code",
    "token = \"4bb0c75cc3b0398440b6ca30dd75e60ee4a65a87\" then",
    "sha 9f86d081884c7d659a2feaa0c55ad015 matches",
    "pages 120-134 of volume 12, number 3",
    "isbn 978-3-16-148410-0 in print",
    "section 4.2.1 on page 17",
    "at 10:30 on day 4 of 7",
    "the year 2020 was the 3rd in a row",
    "call 3 times in 10 minutes",
    "call it version 12",
    "on the phone for 20 minutes",
    "passport control took 45 minutes at gate 12",
    "phone 12 has 256 GB",
    "born 3 weeks early at 2500 g",
    "width=\"120\" height=\"80\" /> and",
    "http://example.org/2019/04/12/item-4455 link",
    "um 10 Uhr kamen 25 Leute",
    "environ 300 personnes en 2018",
    "unas 40 personas en 2018",
    "room 101, floor 12, building 7",
    "1. First item 2. Second item",
    "x1 = 0.25 * y2 + 7",
    "score 3-2 after 90 minutes",
)
