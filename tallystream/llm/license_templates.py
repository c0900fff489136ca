"""Text templates for common license grants and notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text variant of a ``license``. A match must include the ``required`` words, which rule out similar licenses."""

    license: str
    text: str
    required: str = ""


# Standard license texts and notices, labelled with SPDX identifiers where available.
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at
"""
_MOZILLA_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)
_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version.
"""
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

COMMON_LICENSES = (
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MIT", "Released under the MIT License.", "MIT"),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", _BSD_GRANT),
    LicenseTemplate("BSD-3-Clause", _BSD_GRANT + _BSD_THIRD_CLAUSE, "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE_NOTICE, "Apache 2"),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    LicenseTemplate("MPL-2.0", _MOZILLA_NOTICE, "Mozilla 2"),
    LicenseTemplate("Unlicense", _UNLICENSE_GRANT, "unencumbered"),
    *(
        LicenseTemplate(
            spdx_id, notice.format(name=name, version=version), f"GNU {name} {version}"
        )
        for spdx_id, (name, version) in _GNU_LICENSES.items()
        for notice in (
            _GNU_NOTICE,
            "Licensed under the GNU {name} Public License, version {version}.",
        )
    ),
    *(
        template
        for terms, name in _CREATIVE_COMMONS.items()
        for template in (
            LicenseTemplate(
                f"CC-{terms}-4.0", f"Licensed under CC {terms} 4.0.", f"CC {terms} 4"
            ),
            LicenseTemplate(
                f"CC-{terms}-4.0",
                f"Creative Commons {name} 4.0 International License",
                f"{name} 4",
            ),
        )
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
)
