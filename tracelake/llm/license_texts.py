"""Notice templates for common licenses, by SPDX identifier.

Square brackets mark the key phrases that distinguish a license from similar ones, such as its name and version.
"""

from __future__ import annotations

# Opening clauses and standard notices, taken from the published license texts.
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. 2. [Redistributions in binary form] must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ADVERTISING = """
    [All advertising materials] mentioning features or use of this software must display the following acknowledgement:
    This product includes software developed by the copyright holder."""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote]
    products derived from this software without specific prior written permission."""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to [deal in the Software] without restriction"""
_MIT_RIGHTS = """,
    including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to"""
_LICENSE_CLAUSES = {
    "0BSD": f"{_ISC_GRANT} [granted. THE SOFTWARE] IS PROVIDED",
    "Apache-2.0": """
        Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in compliance
        with the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} 3. {_BSD_NO_ENDORSEMENT}",
    "BSD-4-Clause": f"{_BSD_CONDITIONS} 3. {_BSD_ADVERTISING} 4. {_BSD_NO_ENDORSEMENT}",
    "ISC": f"""{_ISC_GRANT}
        [granted, provided that] the above copyright notice and this permission notice appear in all copies.""",
    "MIT": _MIT_GRANT,
    "MIT-0": f"{_MIT_GRANT}{_MIT_RIGHTS} [do so. THE SOFTWARE] IS PROVIDED",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
    "Unlicense": "This is [free and unencumbered] software released into the public domain.",
}
_GNU_NOTICE = """
    you can redistribute it and/or modify it under the terms of the [GNU {name}] as published by the Free Software
    Foundation, either [version {version}] of the License"""

# Versioned license families, as (SPDX identifier prefix, full name, versions).
_GNU_FAMILIES = (
    ("AGPL", "Affero General Public License", "3.0"),
    ("GPL", "General Public License", "1.0 2.0 3.0"),
    ("LGPL", "Library General Public License", "2.0"),
    ("LGPL", "Lesser General Public License", "2.1 3.0"),
)
_FAMILIES = (
    *((prefix, f"GNU {name}", versions) for prefix, name, versions in _GNU_FAMILIES),
    ("AFL", "Academic Free License", "2.1 3.0"),
    ("Apache", "Apache License", "1.0 1.1 2.0"),
    ("Artistic", "Artistic License", "1.0 2.0"),
    ("BSL", "Boost Software License", "1.0"),
    ("BUSL", "Business Source License", "1.1"),
    ("CDDL", "Common Development and Distribution License", "1.0 1.1"),
    ("EPL", "Eclipse Public License", "1.0 2.0"),
    ("EUPL", "European Union Public Licence", "1.1 1.2"),
    ("GFDL", "GNU Free Documentation License", "1.1 1.2 1.3"),
    ("MPL", "Mozilla Public License", "1.0 1.1 2.0"),
    ("ODbL", "Open Database License", "1.0"),
    ("OFL", "SIL Open Font License", "1.0 1.1"),
    ("OSL", "Open Software License", "2.1 3.0"),
    ("SSPL", "Server Side Public License", "1.0"),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_OTHER_IDENTIFIERS = "BSD-2-Clause-Patent BSD-3-Clause-Clear CC0-1.0 MS-PL NCSA PSF-2.0 WTFPL Zlib".split()


def _expand_versions(
    families: tuple[tuple[str, str, str], ...],
) -> list[tuple[str, str, str]]:
    """Expand families into (SPDX id, name, version). The version drops a trailing ".0", which notices may omit."""
    expanded = (
        (prefix, name, version)
        for prefix, name, versions in families
        for version in versions.split()
    )
    return [
        (f"{prefix}-{version}", name, version.removesuffix(".0"))
        for prefix, name, version in expanded
    ]


_CREATIVE_COMMONS_LICENSES = [
    (f"CC-{terms}-{version}", f"Creative Commons {name} {version}")
    for terms, name in _CREATIVE_COMMONS.items()
    for version in _CREATIVE_COMMONS_VERSIONS
]
_IDENTIFIERS = sorted(
    {
        *_LICENSE_CLAUSES,
        *_OTHER_IDENTIFIERS,
        *(spdx for spdx, *_ in _expand_versions(_FAMILIES)),
    }
)
_TAG_TEMPLATES = ("SPDX-License-Identifier: [{}]", "License: [{}]", "[{}] License")

# (SPDX identifier, notice template) pairs. A license can have multiple templates.
TEMPLATES = (
    *_LICENSE_CLAUSES.items(),
    *(
        (spdx, _GNU_NOTICE.format(name=name, version=version))
        for spdx, name, version in _expand_versions(_GNU_FAMILIES)
    ),
    *(
        (spdx, f"[{name}, version {version}]")
        for spdx, name, version in _expand_versions(_FAMILIES)
    ),
    *(
        (spdx, f"[{name} {v}{spdx.split('-')[1]}]")
        for spdx, name, _ in _expand_versions(_FAMILIES)
        for v in ("", "v")
    ),
    *(
        (spdx, f"[{phrase}]")
        for spdx, name in _CREATIVE_COMMONS_LICENSES
        for phrase in (spdx, name)
    ),
    *((spdx, tag.format(spdx)) for spdx in _IDENTIFIERS for tag in _TAG_TEMPLATES),
    ("CC0-1.0", "[CC0 1.0] Universal"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
