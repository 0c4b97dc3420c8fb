"""Names and standard notices used to detect common licenses."""

# Maps each license name to its label.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Maps GNU and Creative Commons labels to the variant names used in their notices.
_GNU = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_notices(name: str) -> list[str]:
    terms = f"under the terms of the GNU {name} Public License"
    return [
        f"licensed under the GNU {name} Public License",
        terms,
        f"This program is free software: you can redistribute it and/or modify it {terms} as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ]


def _build_creative_commons_notices(label: str, name: str) -> list[str]:
    # Versions before 4.0 use "NoDerivs".
    spellings = sorted({name, name.replace("NoDerivatives", "NoDerivs")})
    return [
        f"Licensed under {label.upper()}",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        *(
            f"under {article} Creative Commons {s}"
            for article in ("a", "the")
            for s in spellings
        ),
    ]


# Maps standard notices and their commonly cited clauses to license labels.
LICENSE_NOTICES = {
    "All rights reserved.": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication": "cc0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies.": "isc",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    **{
        notice: label
        for label, name in _GNU.items()
        for notice in _build_gnu_notices(name)
    },
    **{
        notice: label
        for label, name in _CREATIVE_COMMONS.items()
        for notice in _build_creative_commons_notices(label, name)
    },
}
