"""Templates for the license scan: license names and standard license notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies the license ``label``, with the minimum similarity for a match."""

    name: str
    label: str
    text: str
    min_similarity: float = 1.0


def exact_phrase(label: str, text: str) -> Template:
    """Create a template for a phrase of two or more words that must match exactly."""
    return Template(text, label, text)


def notice(label: str, text: str) -> Template:
    """Create a fuzzy-match template for a notice, allowing filled-in names and minor edits."""
    return Template(f"{label} notice", label, text, min_similarity=0.7)


BASE_PHRASES = (
    exact_phrase("gpl", "gnu general public license"),
    exact_phrase("apache", "apache license"),
    exact_phrase("cc-by", "cc by"),
    exact_phrase("mit", "mit license"),
)

EXTRA_PHRASES = (
    exact_phrase("lgpl", "gnu lesser general public license"),
    exact_phrase("agpl", "gnu affero general public license"),
    exact_phrase("gfdl", "gnu free documentation license"),
    exact_phrase("mpl", "mozilla public license"),
    exact_phrase("bsd", "bsd license"),
    exact_phrase("cc-by", "creative commons attribution"),
    exact_phrase("cc-by-nc", "cc by nc"),
    exact_phrase("cc-by-nd", "cc by nd"),
    exact_phrase("cc-by-sa", "cc by sa"),
    exact_phrase("cc0", "cc0 1.0"),
    exact_phrase("all-rights-reserved", "all rights reserved"),
)

# The standard notices that these licenses ask users to include in their files.
NOTICES = (
    notice(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    notice(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    notice(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    notice(
        "lgpl",
        """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU Lesser General Public License as published by the Free Software Foundation;
        either version 2.1 of the License, or (at your option) any later version.""",
    ),
    notice(
        "agpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU Affero General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    ),
    notice(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    notice(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    notice(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    notice(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    ),
)

TEMPLATES = BASE_PHRASES + EXTRA_PHRASES + NOTICES
