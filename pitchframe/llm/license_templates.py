"""Templates for the license scan: common license names and their standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Phrase:
    """An exact word sequence that assigns `label` to any text containing it."""

    label: str
    text: str


@dataclass(frozen=True)
class Notice:
    """A license notice matched in any word order, allowing extra words and some missing ones.

    Notices of related licenses differ by very few words, so a matching block only gets the `label`
    if it contains all `required` words and none of the `barred` ones.
    """

    label: str
    text: str
    required: str = ""
    barred: str = ""


Template = Phrase | Notice

PHRASES = (
    Phrase("gpl", "GNU General Public License"),
    Phrase("apache", "Apache License"),
    Phrase("cc-by", "CC BY"),
    Phrase("mit", "MIT License"),
)


def _build_gnu_notices(label: str, variant: str, barred: str = "") -> list[Notice]:
    name = f"the GNU {variant} General Public License"
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        f" {name} as published by the Free Software Foundation"
    )
    texts = header, f"This work is licensed under {name}, version 3"
    return [Notice(label, text, f"GNU {variant}", barred) for text in texts]


def _build_creative_commons_notices(*terms: str) -> list[Notice]:
    names = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
    label = "-".join(["cc-by", *terms])
    barred_terms = [term for term in names if term not in terms]
    title = " ".join(["Creative Commons Attribution", *map(names.get, terms)])
    full_notice = f"This work is licensed under a {title} 4.0 International License"
    return [
        Notice(label, f"Licensed under {label} 4.0", label, " ".join(barred_terms)),
        Notice(label, full_notice, title, " ".join(map(names.get, barred_terms))),
    ]


# The one-line notices and the opening words of the headers that these licenses recommend.
NOTICES = (
    *_build_gnu_notices("gpl", "", barred="Lesser Affero"),
    *_build_gnu_notices("lgpl", "Lesser"),
    *_build_gnu_notices("agpl", "Affero"),
    Notice("apache", "Licensed under the Apache License, Version 2.0", "Apache"),
    Notice(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    Notice("mit", "Released under the MIT License", "MIT"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        "fee",
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla",
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    Notice("cc0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    *_build_creative_commons_notices(),
    *_build_creative_commons_notices("sa"),
    *_build_creative_commons_notices("nd"),
    *_build_creative_commons_notices("nc"),
    *_build_creative_commons_notices("nc", "sa"),
    *_build_creative_commons_notices("nc", "nd"),
    Notice("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = (*PHRASES, *NOTICES)
