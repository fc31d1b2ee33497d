"""Default license templates for `licenses.scan`, labeled by SPDX identifier."""

from collections.abc import Iterator

NO_LICENSE = "LicenseRef-all-rights-reserved"

_BSD_BINARY_CLAUSE = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAME_CLAUSE = "be used to <<endorse or promote products>> derived from this software without specific prior"
_BSD_ADVERTISING_CLAUSE = "All <<advertising materials mentioning features>> or use of this software must display"

# Distinctive excerpts from the published license texts.
_LICENSE_EXCERPTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause": _BSD_BINARY_CLAUSE,
    "BSD-3-Clause": f"{_BSD_BINARY_CLAUSE} {_BSD_NAME_CLAUSE}",
    "BSD-4-Clause": f"{_BSD_BINARY_CLAUSE} {_BSD_ADVERTISING_CLAUSE} {_BSD_NAME_CLAUSE}",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Common aliases for each license, in addition to its SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ("under the MIT License", "under the terms of the MIT License"),
    "MIT-0": ("MIT No Attribution",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "EPL-1.0": ("Eclipse Public License v1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
}

# GNU licenses as (family, name, versions).
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "Library General Public License", ("2.0",)),
    ("LGPL", "Lesser General Public License", ("2.0", "2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)

# Creative Commons license conditions, their valid combinations, and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _generate_notices() -> Iterator[tuple[str, str]]:
    yield from _LICENSE_EXCERPTS.items()
    for spdx_id, names in _LICENSE_NAMES.items():
        yield from ((spdx_id, f"<<{name}>>") for name in names)
    for family, name, versions in _GNU_LICENSES:
        for version in versions:
            version_label = f"version {version.removesuffix('.0')}"
            yield f"{family}-{version}", f"<<{name}, {version_label}>>"
            for suffix in (
                f"Foundation; <<either {version_label}>>",
                f"<<Foundation; {version_label}>>",
            ):
                yield f"{family}-{version}", f"<<{name}>> as published by the Free Software {suffix}"
    yield "CC0-1.0", "<<creativecommons.org/publicdomain/zero/1.0>>"
    for combination in _CC_COMBINATIONS:
        for version in _CC_VERSIONS:
            name = "-".join(
                _CC_CONDITIONS[condition] for condition in combination.split("-")
            )
            name = (
                name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            )
            yield f"CC-{combination}-{version}", f"<<Creative Commons {name} {version}>>"
            yield f"CC-{combination}-{version}", f"<<creativecommons.org/licenses/{combination}/{version}>>"


def _identifier_template(spdx_id: str) -> str:
    """Build the template that matches an SPDX identifier.

    An identifier of three or more words is distinctive on its own, as in `MIT OR Apache-2.0`. Shorter ones require
    the `SPDX-License-Identifier` tag.
    """
    words = spdx_id.replace(".", "-").split("-")
    return (
        f"<<{spdx_id}>>"
        if len(words) >= 3
        else f"<<SPDX-License-Identifier: {spdx_id}>>"
    )


TEMPLATES = (
    (NO_LICENSE, "All rights reserved."),
    *_generate_notices(),
    *(
        (spdx_id, _identifier_template(spdx_id))
        for spdx_id in dict(_generate_notices())
    ),
)
