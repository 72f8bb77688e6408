"""Catalogue of known licence texts and notices, with columns ``digest``, ``license`` and ``terms``.

Licences are named by SPDX identifier, without distinguishing between "only" and "or later".
"""

import json
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.canonical_text import canonical_digest, canonical_lines

# Ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
# Maps each licence identifier to its terms and the aliases used in notices.
_LICENSES = {
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
    "Unlicense": ("public_domain", []),
    **{spdx_id: ("permissive", []) for spdx_id in ("MIT", "ISC", "0BSD", "Zlib")},
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "Apache-2.0": ("permissive", ["Apache License 2.0", "Apache License, Version 2.0"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    ),
    **{
        spdx_id: (
            "copyleft",
            [
                f"{title}{sep}{version}"
                for title in (full_name, spdx_id[:-4])
                for sep in (", version ", " v")
            ],
        )
        for spdx_id, (full_name, version) in _GNU.items()
    },
    **{
        f"CC-{code}-{version}": (
            terms,
            [
                *map(
                    " ".join,
                    product(
                        ("", "a"),
                        (f"CC {code}", f"Creative Commons {title}"),
                        [version],
                        ("", scope),
                    ),
                )
            ],
        )
        for (code, (title, terms)), (version, scope) in product(
            _CREATIVE_COMMONS.items(), [("3.0", "Unported"), ("4.0", "International")]
        )
    },
}
# A notice combines one option from each opening group, a licence name and an ending.
_NOTICE_OPENINGS = (
    (
        "",
        "This work is",
        "This project is",
        "This software is",
        "This file is",
        "Content is",
    ),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "the", "the terms of the"),
)
_NOTICE_ENDINGS = ("", "License")

# Canonical digests of the official texts that are too long to bundle.
_LONG_TEXT_DIGESTS = {
    "Apache-2.0": "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    "CC0-1.0": "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f",
    "GPL-2.0": "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367",
    "GPL-3.0": "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    "LGPL-2.1": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-2.0": "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
}


def build_license_catalog(texts: DataFrame) -> DataFrame:
    """Build a custom catalogue from ``texts`` (``license``, ``terms``, ``text``), to use alone or in a union."""
    return texts.select(
        canonical_digest(canonical_lines(F.col("text"))).alias("digest"),
        "license",
        "terms",
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of common licence texts, standard file headers and one-line notices."""
    alias_rows = [
        (spdx_id, terms, alias)
        for spdx_id, (terms, aliases) in _LICENSES.items()
        for alias in (spdx_id, *aliases)
    ]
    notices = (
        _table(spark, alias_rows, "name")
        .withColumn(
            "opening",
            F.explode(F.lit([" ".join(words) for words in product(*_NOTICE_OPENINGS)])),
        )
        .withColumn("ending", F.explode(F.lit(list(_NOTICE_ENDINGS))))
        .select(
            "license",
            "terms",
            F.concat_ws(" ", "opening", "name", "ending").alias("text"),
        )
    )
    text_rows = [
        (spdx_id, _LICENSES[spdx_id][0], text) for spdx_id, text in _texts_and_headers()
    ]
    proprietary_row = (
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "All rights reserved.",
    )
    digests = _table(
        spark,
        [
            (spdx_id, _LICENSES[spdx_id][0], digest)
            for spdx_id, digest in _LONG_TEXT_DIGESTS.items()
        ],
        "digest",
    )
    return build_license_catalog(
        notices.union(_table(spark, [*text_rows, proprietary_row], "text"))
    ).unionByName(digests)


def _texts_and_headers() -> Iterator[tuple[str, str]]:
    for file in (files(__package__) / "license_texts").iterdir():
        yield file.name.removesuffix(".txt"), file.read_text("utf-8")
    for spdx_id in _LICENSES:
        for suffix in ("", "-only", "-or-later") if spdx_id in _GNU else ("",):
            yield spdx_id, f"SPDX-License-Identifier: {spdx_id}{suffix}"
    for (spdx_id, (full_name, version)), subject in product(
        _GNU.items(), ("program", "library")
    ):
        yield spdx_id, (
            f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the "
            f"{full_name} as published by the Free Software Foundation, either version {version} of the License, or "
            "(at your option) any later version."
        )
    yield "Apache-2.0", (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    )
    yield "MPL-2.0", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    )


def _table(
    spark: SparkSession, rows: list[tuple[str, str, str]], value_column: str
) -> DataFrame:
    """Build a DataFrame of ``license``, ``terms`` and ``value_column``, embedded as a literal in the query plan."""
    literal = F.from_json(F.lit(json.dumps(rows)), "array<array<string>>")
    exploded = spark.range(1, numPartitions=1).select(F.explode(literal).alias("cells"))
    return exploded.select(
        *(
            F.col("cells")[i].alias(name)
            for i, name in enumerate(("license", "terms", value_column))
        )
    )
