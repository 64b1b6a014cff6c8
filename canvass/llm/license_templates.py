"""Names and standard notices of common licenses. Matching ignores case and punctuation."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies the license ``label``. Its ``name`` must be unique."""

    name: str
    label: str
    text: str


# The four base license names, which are always reported separately.
BASE_NAMES = (
    Template("gpl name", "gpl", "GNU General Public License"),
    Template("apache name", "apache", "Apache License"),
    Template("cc-by name", "cc-by", "CC BY"),
    Template("mit name", "mit", "MIT License"),
)

OTHER_NAMES = (
    Template("lgpl name", "lgpl", "GNU Lesser General Public License"),
    Template("agpl name", "agpl", "GNU Affero General Public License"),
    Template("gfdl name", "gfdl", "GNU Free Documentation License"),
    Template("gpl-2.0 name", "gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0 name", "gpl-3.0", "GNU General Public License, version 3"),
    Template("apache-2.0 name", "apache-2.0", "Apache License, Version 2.0"),
    Template("mpl name", "mpl", "Mozilla Public License"),
    Template("epl name", "epl", "Eclipse Public License"),
    Template("bsd name", "bsd", "BSD License"),
    Template("isc name", "isc", "ISC License"),
    Template("cc-by long name", "cc-by", "Creative Commons Attribution"),
    Template("cc-by-sa name", "cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc name", "cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd name", "cc-by-nd", "CC BY-ND"),
    Template("cc0 name", "cc0", "CC0 1.0"),
    Template("reservation", "all-rights-reserved", "All rights reserved"),
)

# The grant clause of each license, verbatim from its publisher.
NOTICES = (
    Template(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache-2.0 notice",
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "lgpl notice",
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    Template(
        "agpl notice",
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "mpl notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = BASE_NAMES + OTHER_NAMES + NOTICES
