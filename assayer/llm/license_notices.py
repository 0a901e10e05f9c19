"""Reference notice texts for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """One notice text for a ``license``. Notices in a ``family`` are so similar that only the best match counts."""

    license: str
    family: str
    text: str


def _build_gnu_notices(name: str, title: str, version: str) -> list[Notice]:
    texts = (
        f"GNU {title}, version {version}",
        f"GNU {title} v{float(version)}",
        f"licensed under the {name}v{version}",
        f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the "
        f"Free Software Foundation, either version {version} of the License",
    )
    return [Notice(f"{name}-{float(version)}", "GNU", text) for text in texts]


def _build_creative_commons_notices(terms: str, version: str) -> list[Notice]:
    term_names = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    title = "-".join(term_names[term] for term in terms.split("-"))
    texts = (f"CC {terms} {version}", f"Creative Commons {title} {version}")
    return [Notice(f"CC-{terms}-{version}", "CC", text) for text in texts]


# Short declarations and the opening text of public licenses, keyed by SPDX identifier where one exists.
_NOTICE_TEXTS = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD": (
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0",),
    "CC0-1.0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0",),
    "GFDL": ("under the terms of the GNU Free Documentation License",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "all-rights-reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ),
}

NOTICES = (
    *(
        Notice(name, name, text)
        for name, texts in _NOTICE_TEXTS.items()
        for text in texts
    ),
    *_build_gnu_notices("GPL", "General Public License", "2"),
    *_build_gnu_notices("GPL", "General Public License", "3"),
    *_build_gnu_notices("LGPL", "Lesser General Public License", "2.1"),
    *_build_gnu_notices("LGPL", "Lesser General Public License", "3"),
    *_build_gnu_notices("AGPL", "Affero General Public License", "3"),
    *(
        notice
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
        for notice in _build_creative_commons_notices(terms, version)
    ),
)
