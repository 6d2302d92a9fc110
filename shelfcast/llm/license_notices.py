"""Standard notice templates for common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice. The optional `name` phrase distinguishes licenses with similar notices."""

    label: str
    text: str
    name: str = ""


_GNU_GRANT = "you can redistribute it and/or modify it under the terms of the"
_GNU_LICENSES = {
    "gpl": "GNU General",
    "lgpl": "GNU Lesser",
    "agpl": "GNU Affero",
}
_CREATIVE_COMMONS = {
    "cc-by": ("CC BY 4", "Attribution 4"),
    "cc-by-sa": ("CC BY-SA", "Attribution-ShareAlike"),
    "cc-by-nd": ("CC BY-ND", "Attribution-NoDerivatives"),
    "cc-by-nc": ("CC BY-NC", "Attribution-NonCommercial"),
}


def _build_gnu_templates(label: str, name: str) -> tuple[Template, ...]:
    title = f"{name.removesuffix(' General')} General Public License"
    return (
        Template(label, f"licensed under the {title}", name),
        Template(
            label,
            f"{_GNU_GRANT} {title} as published by the Free Software Foundation",
            name,
        ),
        Template(label, f"SPDX-License-Identifier: {label}"),
    )


def _build_creative_commons_templates(
    label: str, short_name: str, long_name: str
) -> tuple[Template, ...]:
    return Template(label, short_name), Template(label, f"Creative Commons {long_name}")


NOTICES = (
    Template("mit", "under the MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    Template(
        "apache-2", "Licensed under the Apache License, Version 2.0", "Apache License"
    ),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0", "Apache 2"),
    Template("apache-2", "www.apache.org/licenses/LICENSE-2.0", "apache.org"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mpl-2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", "CC0 1"),
    Template("all-rights-reserved", "All rights reserved"),
    *(
        notice
        for label, name in _GNU_LICENSES.items()
        for notice in _build_gnu_templates(label, name)
    ),
    *(
        notice
        for label, names in _CREATIVE_COMMONS.items()
        for notice in _build_creative_commons_templates(label, *names)
    ),
)
