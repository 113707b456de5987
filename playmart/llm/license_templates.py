"""Templates for license detection: license names and the standard notices recommended by their publishers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text template for the license ``label``. Key phrases in braces are required; the rest may vary."""

    name: str
    label: str
    text: str


# Mentions of a license family by name.
MENTIONS = (
    LicenseTemplate("mit-mention", "mit", "{MIT License}"),
    LicenseTemplate("apache-mention", "apache", "{Apache License}"),
    LicenseTemplate("gpl-mention", "gpl", "{General Public License}"),
)

# GNU licenses with their published versions, and Creative Commons licenses with their conditions.
_GNU_LICENSES = {
    "gpl": ("GNU General Public License", ("2", "3")),
    "lgpl": ("GNU Lesser General Public License", ("2.1", "3")),
    "agpl": ("GNU Affero General Public License", ("3",)),
}
_CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_notices(
    family: str, title: str, version: str
) -> tuple[LicenseTemplate, ...]:
    label = f"{family}-{float(version)}"
    header = f"""This program is free software: you can redistribute it and/or modify it under the terms of the
        {{{title}}} as published by the Free Software Foundation, either {{version {version} of the License}},
        or (at your option) any later version."""
    line = f"This work is licensed under the {{{title}, version {version}}}."
    return LicenseTemplate(f"{label}-header", label, header), LicenseTemplate(
        f"{label}-line", label, line
    )


def _build_creative_commons_notices(
    code: str, title: str, version: str
) -> tuple[LicenseTemplate, ...]:
    label = f"cc-{code}-{version}"
    header = f"This work is licensed under a {{Creative Commons {title} {version}}} International License."
    line = f"Licensed under {{CC {code} {version}}}."
    return LicenseTemplate(f"{label}-header", label, header), LicenseTemplate(
        f"{label}-line", label, line
    )


NOTICES = (
    LicenseTemplate(
        "mit-grant",
        "mit",
        """{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software {without restriction}""",
    ),
    LicenseTemplate(
        "apache-2.0-line",
        "apache-2.0",
        "Licensed under the {Apache License, Version 2.0}",
    ),
    LicenseTemplate(
        "bsd-grant",
        "bsd",
        """{Redistribution and use in source and binary forms}, with or without modification, {are permitted}
        provided that the following conditions are met""",
    ),
    LicenseTemplate(
        "bsd-endorsement-clause",
        "bsd-3-clause",
        """{Neither the name of} the copyright holder nor the names of its contributors may be used to
        {endorse or promote products} derived from this software without specific prior written permission.""",
    ),
    LicenseTemplate(
        "isc-grant",
        "isc",
        """{Permission to use, copy, modify}, and/or distribute this software for any purpose
        {with or without fee is hereby granted}""",
    ),
    LicenseTemplate(
        "mpl-2.0-header",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}.",
    ),
    LicenseTemplate(
        "epl-2.0-header",
        "epl-2.0",
        """This program and the accompanying materials are made available under the terms of the
        {Eclipse Public License} {2.0}""",
    ),
    LicenseTemplate(
        "bsl-1.0-line",
        "bsl-1.0",
        "Distributed under the {Boost Software License, Version 1.0}.",
    ),
    LicenseTemplate(
        "unlicense-dedication",
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}.",
    ),
    LicenseTemplate(
        "cc0-1.0-line", "cc0-1.0", "This work is marked with {CC0 1.0} Universal."
    ),
    LicenseTemplate("rights-reserved", "all-rights-reserved", "{All rights reserved}."),
    *(
        notice
        for family, (title, versions) in _GNU_LICENSES.items()
        for version in versions
        for notice in _build_gnu_notices(family, title, version)
    ),
    *(
        notice
        for code, title in _CREATIVE_COMMONS_LICENSES.items()
        for version in ("3.0", "4.0")
        for notice in _build_creative_commons_notices(code, title, version)
    ),
)

TEMPLATES = (*MENTIONS, *NOTICES)
