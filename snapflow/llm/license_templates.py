"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text and the label assigned to documents that match it.

    A text block matches if it has at least the fraction `containment` of the template's distinct
    words, in any order. Without a threshold, the template must match as an exact phrase.
    """

    label: str
    wording: str
    containment: float | None = None


# The names of the three most common software licenses.
BASE_PHRASES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# The names of other licenses and terms of use.
OTHER_PHRASES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("proprietary", "All rights reserved"),
)

# The opening sentences of the licenses' published notices.
NOTICES = (
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
        0.8,
    ),
    LicenseTemplate(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        0.8,
    ),
    LicenseTemplate(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
        0.8,
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
        0.8,
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
        0.95,
    ),
    LicenseTemplate(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
        0.8,
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
        0.8,
    ),
)

LICENSE_TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)
