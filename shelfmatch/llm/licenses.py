"""Notices of public licences, as they appear in documents and source files.

Each entry is the identifier of the licence and the wording of one notice.
"""

# How one line puts a work under a licence, and what such lines call the licences.
_STARTS = ("under the", "terms of the")
_STARTS_OF_SHORT_NAMES = ("licensed under the", "released under the", "distributed under the", "available under the", "terms of the")
_NAMES = {
    "MIT": ("MIT License", "MIT Licence"),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0 License", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
}
_GNU_NAMES = {
    "GPL": (("GNU General Public License", "GNU GPL"), ("2", "3")),
    "LGPL": (("GNU Lesser General Public License", "GNU LGPL"), ("2.1", "3")),
    "AGPL": (("GNU Affero General Public License", "GNU AGPL"), ("3",)),
}


def _gnu_lines():
    """Lines such as ``under the GNU GPL v3 or later``."""
    for short, (names, versions) in _GNU_NAMES.items():
        for version in versions:
            license = f"{short}-{version if '.' in version else version + '.0'}"
            for start in _STARTS:
                for line in (f"{start} {name} {written}{version}" for name in names for written in ("version ", "v")):
                    yield license, line
                    yield f"{license}-or-later", f"{line} or later"
                    yield f"{license}-or-later", f"{line} or any later version"


def _gnu_notices():
    """The notice that the GNU licences ask for at the top of each file."""
    for short, (names, versions) in _GNU_NAMES.items():
        for version in versions:
            for work in ("program", "library") if short == "LGPL" else ("program",):
                yield (
                    f"{short}-{version if '.' in version else version + '.0'}-or-later",
                    f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {names[0]} "
                    f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
                )


LINES = (
    *(
        (license, f"{start} {name}")
        for license, names in _NAMES.items()
        for name in names
        for start in (_STARTS if len(name.split()) > 2 else _STARTS_OF_SHORT_NAMES)
    ),
    *_gnu_lines(),
)

NOTICES = (
    *_gnu_notices(),
    (
        "Apache-2.0",
        'you may not use this file except in compliance with the License. You may obtain a copy of the License at '
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
)
