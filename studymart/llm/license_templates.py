"""Templates for common license notices, labeled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice.

    Words in [brackets] distinguish it from similar templates and are all required for a match. The
    first is the anchor word where the search starts, so it should be a rare word.
    """

    license: str
    terms: str
    wording: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

_MIT = """Permission is [hereby] granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is [hereby] granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
_BSD = """[Redistribution] and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to [endorse] or promote products derived from this software without specific prior
    written permission."""
_APACHE = """Licensed under the [Apache] License, Version [2].0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the [Mozilla] Public License,
    v. [2].0."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms
    of the {name} as published by the Free Software Foundation, either version [{version}] of the
    License"""
_UNLICENSE = "This is free and [unencumbered] software released into the public domain."

_GNU_LICENSES = (
    ("GPL-2.0", "[GNU] General Public License", "2"),
    ("GPL-3.0", "[GNU] General Public License", "3"),
    ("LGPL-2.1", "[GNU Lesser] General Public License", "2.1"),
    ("LGPL-3.0", "[GNU Lesser] General Public License", "3"),
    ("AGPL-3.0", "[GNU Affero] General Public License", "3"),
)
_COMMONS_LICENSES = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

TEMPLATES = (
    Template("MIT", PERMISSIVE, _MIT),
    Template("MIT", PERMISSIVE, "Released under the [MIT] License."),
    Template("ISC", PERMISSIVE, _ISC),
    Template("BSD-2-Clause", PERMISSIVE, _BSD),
    Template("BSD-3-Clause", PERMISSIVE, f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Template("Apache-2.0", PERMISSIVE, _APACHE),
    Template(
        "Apache-2.0", PERMISSIVE, "Licensed under the [Apache] License, Version [2].0."
    ),
    Template("Unlicense", PERMISSIVE, _UNLICENSE),
    Template("CC0-1.0", PERMISSIVE, "Dedicated to the public domain under [CC0] 1.0."),
    Template("MPL-2.0", COPYLEFT, _MOZILLA),
    *(
        Template(identifier, COPYLEFT, wording.format(name=name, version=version))
        for identifier, name, version in _GNU_LICENSES
        for wording in (_GNU, "Licensed under the {name}, version [{version}].")
    ),
    *(
        Template(f"CC-{code}-4.0", terms, wording)
        for code, name, terms in _COMMONS_LICENSES
        for wording in (
            f"Licensed under [CC {code} 4].0.",
            f"Licensed under a Creative [Commons {name} 4].0 International License.",
        )
    ),
    Template("LicenseRef-all-rights-reserved", RESTRICTED, "All rights [reserved]."),
)
