"""Templates for common license notices: short mentions, quoted clauses and SPDX tags."""

from typing import NamedTuple

_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


class Template(NamedTuple):
    """A notice text for ``license``. A ``family`` groups license variants with similar wording."""

    license: str
    family: str
    text: str


def _gnu_templates(license: str, name: str, version: str) -> list[Template]:
    notices = (
        f"GNU {name} Public License, version {version}",
        f"GNU {name} Public License v{version}",
        "you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} Public License as published by the Free Software Foundation, either "
        f"version {version} of the License, or (at your option) any later version.",
    )
    return [Template(license, "GNU", text) for text in notices]


def _creative_commons_templates(terms: str) -> list[Template]:
    name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
    return [
        Template(f"CC-{terms}-{version}", "CC", text)
        for version in ("3.0", "4.0")
        for text in (f"CC {terms} {version}", f"Creative Commons {name} {version}")
    ]


def _spdx_templates(license: str, family: str) -> list[Template]:
    suffixes = ("", "+", "-only", "-or-later") if family == "GNU" else ("",)
    tags = (f"SPDX-License-Identifier: {license}{suffix}" for suffix in suffixes)
    return [Template(license, family, tag) for tag in tags]


_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)

_NOTICES = (
    Template("MIT", "MIT", "under the MIT License"),
    Template("MIT-0", "MIT", "MIT No Attribution"),
    Template(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    Template("Apache-2.0", "Apache", "Apache License 2.0"),
    Template("BSD-2-Clause", "BSD", "BSD 2-Clause License"),
    Template("BSD-2-Clause", "BSD", _BSD_CLAUSES),
    Template("BSD-3-Clause", "BSD", "BSD 3-Clause License"),
    Template(
        "BSD-3-Clause",
        "BSD",
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    Template(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template("MPL-2.0", "MPL", "Mozilla Public License, v. 2.0"),
    Template("MPL-2.0", "MPL", "Mozilla Public License Version 2.0"),
    Template("EPL-2.0", "EPL", "Eclipse Public License 2.0"),
    Template(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", "CC", "CC0 1.0 Universal"),
    Template("All-Rights-Reserved", "Proprietary", "All rights reserved"),
    Template("All-Rights-Reserved", "Proprietary", "Alle Rechte vorbehalten"),
    Template("All-Rights-Reserved", "Proprietary", "Tous droits réservés"),
    Template("All-Rights-Reserved", "Proprietary", "Todos los derechos reservados"),
    *_gnu_templates("GPL-2.0", "General", "2"),
    *_gnu_templates("GPL-3.0", "General", "3"),
    *_gnu_templates("LGPL-2.1", "Lesser General", "2.1"),
    *_gnu_templates("LGPL-3.0", "Lesser General", "3"),
    *_gnu_templates("AGPL-3.0", "Affero General", "3"),
    *(
        template
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for template in _creative_commons_templates(terms)
    ),
)
_SPDX_LICENSES = dict.fromkeys(
    notice[:2] for notice in _NOTICES if notice.family != "Proprietary"
)

TEMPLATES = (
    *_NOTICES,
    *(tag for license in _SPDX_LICENSES for tag in _spdx_templates(*license)),
)
