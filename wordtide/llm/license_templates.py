"""Templates for the published text of common licenses and their notices; see `markup`."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A marked-up pattern that identifies a license.

    ``kind`` is ``mention`` (a phrase), ``tag`` (an SPDX identifier), ``notice`` (a license grant)
    or ``text`` (the license terms).
    """

    label: str
    kind: str
    markup: str


def _optional(*regions: str) -> str:
    return " ".join(f"<<beginOptional>>{region}<<endOptional>>" for region in regions)


def _replaceable(name: str, n_words: int) -> str:
    return f'<<var;name="{name}";words={n_words}>>'


def _gnu_notice(family: str, version: str) -> str:
    publisher = "as published by the Free Software Foundation"
    return f"""under {_optional("the terms of")} the GNU {family} General Public License
        {_optional(publisher, "either")} version {version}
        {_optional("of the License", "or (at your option) any later version")}"""


def _creative_commons_templates(label: str, terms: str) -> list[LicenseTemplate]:
    names = label, f"Creative Commons {terms}"
    prefix = _optional("a", "the")
    suffix = _optional("International", "Unported", "License")
    return [
        LicenseTemplate(label, "notice", f"under {prefix} {name} {version} {suffix}")
        for name in names
        for version in ("3.0", "4.0")
    ]


_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
    {_replaceable("work", 12)} to deal in the {_replaceable("work", 2)}
    without restriction, including
    {_optional("without limitation")} the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the {_replaceable("work", 2)}
    and to permit persons to whom the
    {_replaceable("work", 3)} furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice {_optional("(including the next paragraph)")} shall
    be included in all copies or substantial portions of the {_optional("Software")}"""

_ISC = f"""Permission to use, copy, modify, and {_optional("or")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    {_replaceable("bullet", 1)} Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer.
    {_replaceable("bullet", 1)} Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{_replaceable("bullet", 1)} Neither the name of {_replaceable("holder", 12)}
    nor the names of its contributors may be used to endorse or promote products derived from this
    software without specific prior written permission."""

_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED {_replaceable("holder", 12)} "AS IS"'

_APACHE_NOTICE = f"""Licensed under the Apache License, Version 2.0
    {_optional('(the "License")')}
    {_optional("you may not use this file except in compliance with the License")}"""

_MOZILLA_NOTICE = f"""subject to the terms of the Mozilla Public License,
    {_optional("v.", "version")} 2.0"""

# SPDX short identifier for each license, as used in source file tags.
_SPDX_IDS = {
    "mit": "MIT",
    "isc": "ISC",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "apache-2": "Apache-2.0",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "unlicense": "Unlicense",
}

TEMPLATES = (
    LicenseTemplate("mit", "mention", "under the MIT License"),
    LicenseTemplate("apache-2", "mention", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "mention", "CC BY-NC"),
    LicenseTemplate("mit", "text", _MIT),
    LicenseTemplate("isc", "text", _ISC),
    LicenseTemplate("bsd-2-clause", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "bsd-3-clause",
        "text",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    LicenseTemplate("apache-2", "notice", _APACHE_NOTICE),
    LicenseTemplate("mpl-2", "notice", _MOZILLA_NOTICE),
    LicenseTemplate("gpl-2", "notice", _gnu_notice("", "2")),
    LicenseTemplate("gpl-3", "notice", _gnu_notice("", "3")),
    LicenseTemplate("lgpl-2.1", "notice", _gnu_notice("Lesser", "2.1")),
    LicenseTemplate("lgpl-3", "notice", _gnu_notice("Lesser", "3")),
    LicenseTemplate("agpl-3", "notice", _gnu_notice("Affero", "3")),
    *_creative_commons_templates("cc-by", "Attribution"),
    *_creative_commons_templates("cc-by-sa", "Attribution-ShareAlike"),
    *_creative_commons_templates("cc-by-nd", "Attribution-NoDerivatives"),
    *_creative_commons_templates("cc-by-nc", "Attribution-NonCommercial"),
    *_creative_commons_templates("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates(
        "cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate("cc0", "notice", f"CC0 1.0 {_optional('Universal')}"),
    LicenseTemplate(
        "unlicense",
        "notice",
        "free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "notice", "All rights reserved"),
    *(
        LicenseTemplate(label, "tag", f"SPDX-License-Identifier: {spdx_id}")
        for label, spdx_id in _SPDX_IDS.items()
    ),
)
