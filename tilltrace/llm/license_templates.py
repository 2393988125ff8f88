"""Text templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text to match, and its label.

    Attributes:
        exact: require an exact match and report every occurrence, e.g. for a licence name.
        verbatim: require an exact match, but let a longer overlapping match take precedence.
    """

    label: str
    text: str
    exact: bool = False
    verbatim: bool = False


# The names of the three most common licences.
NAMES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
)

# Creative Commons licence codes mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Creative Commons version suffixes before 4.0. These versions use "NoDerivs" for "NoDerivatives".
_EARLIER_VERSIONS = ("2.0 Generic", "2.5 Generic", "3.0 Unported")

# SPDX licence identifier prefixes. The lowercased prefix is used as the label.
_SPDX_FAMILIES = (
    "AGPL",
    "Apache",
    "BSD",
    "CC0",
    "GPL",
    "ISC",
    "LGPL",
    "MIT",
    "MPL",
    "Unlicense",
)

_GNU = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}

# The standard notices or opening grant clauses of public licences.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template(
        "apache",
        """Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ),
    *(
        Template(
            label,
            f"""is free software: you can redistribute it and/or modify it under the terms of the
            GNU {name} Public License as published by the Free Software Foundation""",
        )
        for label, name in _GNU.items()
    ),
    *(
        Template(label, f"under the GNU {name} Public License")
        for label, name in _GNU.items()
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    *(
        Template(f"cc-{code.lower()}", text)
        for code, name in _CREATIVE_COMMONS.items()
        for text in (
            f"licensed under CC {code} 4.0",
            f"Creative Commons {name} 4.0 International License",
        )
    ),
    *(
        Template(
            f"cc-{code.lower()}",
            f"Creative Commons {name.replace('NoDerivatives', 'NoDerivs')} {version} License",
        )
        for code, name in _CREATIVE_COMMONS.items()
        for version in _EARLIER_VERSIONS
    ),
    *(
        Template(family.lower(), f"SPDX-License-Identifier: {family}", verbatim=True)
        for family in (*_SPDX_FAMILIES, *(f"CC-{code}" for code in _CREATIVE_COMMONS))
    ),
    Template("all-rights-reserved", "All rights reserved"),
)
