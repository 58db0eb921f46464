"""Text templates used by the license scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and its text. A ``verbatim`` template requires an exact phrase match."""

    label: str
    text: str
    verbatim: bool = False


PHRASES = (
    Template("cc-by", "cc by", verbatim=True),
    Template("gpl", "general public license", verbatim=True),
    Template("reserved", "all rights reserved", verbatim=True),
)

# One-line references to common public licenses, and the opening text of their standard notices.
NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    Template("bsd", "under the BSD License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright notice",
    ),
    Template("cc-by", "licensed under a Creative Commons Attribution License"),
    Template("cc-by-nc", "CC BY-NC 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA 4.0"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 Public Domain Dedication"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
