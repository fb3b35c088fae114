"""Names and standard notices used to detect common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the license ``label``. A ``verbatim`` template must match word for word.

    Licenses in the same ``family`` have nearly identical wording, so only their best match per block is kept.
    """

    label: str
    text: str
    family: str | None = None
    verbatim: bool = False


NAMES = (
    Template("mit", "MIT License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("gpl", "General Public License", verbatim=True),
)

# Excerpts from the standard notices that these licenses ask users to include.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation"
)
_NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template("gpl", _GNU_NOTICE.format("General"), "gnu"),
    Template("lgpl", _GNU_NOTICE.format("Lesser General"), "gnu"),
    Template("agpl", _GNU_NOTICE.format("Affero General"), "gnu"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Creative Commons license terms and their valid combinations.
_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CREATIVE_COMMONS = tuple(
    Template(f"cc-{terms}", f"{name} {version}")
    for terms in _CC_LICENSES
    for name in (
        f"CC {terms}",
        "Creative Commons " + " ".join(_CC_TERMS[term] for term in terms.split("-")),
    )
    for version in ("3.0", "4.0")
)

_SPDX_TAGS = tuple(
    Template(label, f"SPDX-License-Identifier: {label}")
    for label in (
        "agpl",
        "apache",
        "bsd",
        "epl",
        "gpl",
        "isc",
        "lgpl",
        "mit",
        "mpl",
        "unlicense",
    )
)

TEMPLATES = NAMES + _NOTICES + _CREATIVE_COMMONS + _SPDX_TAGS
