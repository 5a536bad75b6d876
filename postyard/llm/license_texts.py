"""Standard texts and notices for common public licences.

Licences are named by SPDX identifier where one exists. Words in square brackets distinguish a
licence from similar ones and are required for a match.
"""

from __future__ import annotations

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the [Software] without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this [software] for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and [binary] forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to [endorse] or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the [Mozilla] Public License,
v. [2.0]. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version [{version}] of the License,
or (at your option) any later version."""

_UNLICENSE = (
    "This is free and [unencumbered] software released into the [public domain]."
)

_GNU_LICENSES = [
    ("GPL", "[GNU General] Public License", ["2.0", "3.0"]),
    ("LGPL", "[GNU Lesser] General Public License", ["2.1", "3.0"]),
    ("AGPL", "[GNU Affero] General Public License", ["3.0"]),
]

_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]


def get_standard_license_texts() -> list[tuple[str, str]]:
    """Return ``(licence, text)`` templates. A licence may have several templates."""
    templates = [
        ("MIT", _MIT),
        ("ISC", _ISC),
        ("BSD-2-Clause", _BSD),
        ("BSD-3-Clause", f"{_BSD} {_BSD_NO_ENDORSEMENT_CLAUSE}"),
        ("Apache-2.0", _APACHE),
        ("MPL-2.0", _MOZILLA),
        ("Unlicense", _UNLICENSE),
    ]
    titles = [
        ("MIT", "the [MIT License]"),
        ("ISC", "the [ISC License]"),
        ("BSD-2-Clause", "the [BSD 2-Clause] License"),
        ("BSD-3-Clause", "the [BSD 3-Clause] License"),
        ("Apache-2.0", "the [Apache] License, Version [2.0]"),
        ("MPL-2.0", "the [Mozilla] Public License, Version [2.0]"),
        ("CC0-1.0", "[CC0] 1.0 Universal"),
    ]
    for family, name, versions in _GNU_LICENSES:
        for version in versions:
            templates.append(
                (f"{family}-{version}", _GNU.format(name=name, version=version))
            )
            titles.append((f"{family}-{version}", f"the {name}, version [{version}]"))
    for terms in _CC_LICENSES:
        expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in ("3.0", "4.0"):
            name = f"CC-{terms}-{version}"
            templates.append((name, f"[CC {terms} {version}]"))
            templates.append((name, f"[Creative Commons {expanded_terms} {version}]"))

    templates += [(name, f"under {title}") for name, title in titles]
    names = dict.fromkeys(name for name, _ in templates)
    templates += [(name, f"[SPDX]-License-Identifier: [{name}]") for name in names]
    return [*templates, ("All-Rights-Reserved", "[All rights reserved]")]
