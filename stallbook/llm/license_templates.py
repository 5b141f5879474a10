"""Templates for common license declarations."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text to match: word for word if ``verbatim``, otherwise by enough of its words in close proximity."""

    label: str
    text: str
    verbatim: bool = False


BASE_PHRASES = (
    Template("mit", "under the mit license", verbatim=True),
    Template("apache-2", "apache license version 2", verbatim=True),
    Template("cc-by-nc", "cc by nc", verbatim=True),
)

# Additional license names and SPDX tags.
PHRASES = tuple(
    Template(label, text, verbatim=True)
    for label, text in (
        ("agpl", "GNU Affero General Public License"),
        ("all-rights-reserved", "All rights reserved"),
        ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
        ("bsd", "SPDX-License-Identifier: BSD"),
        ("cc-by", "Creative Commons Attribution 4.0"),
        ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
        ("cc-by-nd", "CC BY-ND"),
        ("cc-by-sa", "CC BY-SA"),
        ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
        ("cc0", "CC0 1.0"),
        ("gpl", "GNU General Public License"),
        ("lgpl", "GNU Lesser General Public License"),
        ("mit", "SPDX-License-Identifier: MIT"),
        ("mpl-2", "Mozilla Public License Version 2.0"),
    )
)

# The opening sentences of the licenses' published standard notices.
NOTICES = (
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)

TEMPLATES = (*BASE_PHRASES, *PHRASES, *NOTICES)
