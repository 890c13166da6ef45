"""Standard license notices and name phrases used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. A match may differ from ``text`` by a few words.

    ``key_words``, such as "apache" or "lesser", distinguish licenses whose notices are otherwise alike.
    A match must contain all of them, in any position. Use None if the text is unique to one license.
    """

    label: str
    key_words: str | None
    text: str


# Phrases that identify a license regardless of context, mapped to its label.
LICENSE_NAME_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# SPDX identifier prefixes, keyed by license label.
_SPDX_TAGS = {
    "agpl": "AGPL",
    "apache": "Apache-2.0",
    "bsd": "BSD",
    "cc0": "CC0-1.0",
    "epl": "EPL",
    "gpl": "GPL",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl": "MPL",
    "unlicense": "Unlicense",
}

# Creative Commons license terms and their six valid combinations.
_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")


def _build_cc_templates(terms: str) -> list[LicenseTemplate]:
    label = f"cc-{terms}"
    name = "-".join(map(_CC_TERMS.get, terms.split("-")))
    # The plain CC BY name is too short to be distinctive, so its notice includes the version.
    version = " 4.0" if terms == "by" else ""
    spellings = dict.fromkeys([name, name.replace("NoDerivatives", "NoDerivs")])
    return [
        *(
            LicenseTemplate(
                label, words, f"licensed under a Creative Commons {words}{version}"
            )
            for words in spellings
        ),
        LicenseTemplate(label, label, f"licensed under CC {terms.upper()}{version}"),
        LicenseTemplate(label, label, f"SPDX-License-Identifier: {label.upper()}"),
    ]


# Grant clauses and short notices taken from the official license texts and usage guides.
LICENSE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        None,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate("mit", "mit", "Licensed under the MIT License"),
    LicenseTemplate(
        "apache",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "apache", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "gpl",
        "general",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("gpl", "general", "licensed under the GNU General Public License"),
    LicenseTemplate(
        "lgpl",
        "lesser",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "agpl",
        "affero",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd",
        None,
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        None,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mpl",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        None,
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "lgpl", "lesser", "licensed under the GNU Lesser General Public License"
    ),
    LicenseTemplate(
        "agpl", "affero", "licensed under the GNU Affero General Public License"
    ),
    *(
        LicenseTemplate(label, label, f"SPDX-License-Identifier: {tag}")
        for label, tag in _SPDX_TAGS.items()
    ),
    *(template for terms in _CC_LICENSES for template in _build_cc_templates(terms)),
    LicenseTemplate("all-rights-reserved", None, "All rights reserved"),
)
