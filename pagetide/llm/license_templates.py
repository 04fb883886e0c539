"""License name and standard notice templates used by the license scan."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies a license.

    A template with ``key_phrases`` is a notice: those phrases must match exactly, but other words may differ.
    A template without them is a name and must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Unversioned names of the four major license families.
FAMILY_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Names of specific versions and additional licenses.
NAME_TEMPLATES = (
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
)


def _build_gnu_notice(label: str, name: str, version: str) -> LicenseTemplate:
    text = (
        f"you can redistribute it and/or modify it under the terms of the {name} as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version"
    )
    return LicenseTemplate(label, text, (name, f"version {version} of the License"))


# Grant clauses from the published license notices.
NOTICE_TEMPLATES = (
    _build_gnu_notice("gpl-2.0", "GNU General Public License", "2"),
    _build_gnu_notice("gpl-3.0", "GNU General Public License", "3"),
    _build_gnu_notice("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _build_gnu_notice("lgpl-3.0", "GNU Lesser General Public License", "3"),
    _build_gnu_notice("agpl-3.0", "GNU Affero General Public License", "3"),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        ("Apache", "2.0"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("hereby granted, free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("for any purpose with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
        ("is granted to anyone", "including commercial applications"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "into the public domain"),
    ),
)

TEMPLATES = FAMILY_TEMPLATES + NAME_TEMPLATES + NOTICE_TEMPLATES
