"""Inputs: tables, the ID manifest, the document store and metadata file trees."""
