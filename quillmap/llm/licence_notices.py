"""Finding licence notices in texts with a trained paragraph classifier.

The features are pairs of neighbouring words that occur in licence notices and
not in the ordinary text learned from.  Lines that hold a pair typical of some
family, next to one another, make a notice, unless parts of them are notices of
different families by themselves.  A sparse logistic regression names its licence family
or calls it unknown, and a named family counts only if one of its templates is
largely there.  Everything but the fit runs as joins and aggregations, and lines
without any such pair drop out before the first shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillmap.llm.columns import let

#: Usual notices of each licence family.
TEMPLATES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "This software is released under the Apache 2.0 license",
        "You may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "BSD": [
        "Released under the BSD License",
        "Licensed under the 3-clause BSD license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU GPL v3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 3",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC0": [
        "Released under CC0 1.0",
        "To the extent possible under law, the author has waived all copyright and related rights to this work",
    ],
}
#: Names and identifiers of each licence family, as notices use them.
NAMES = {
    "Apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache License"],
    "MIT": ["MIT License", "MIT/X11 license", "Expat license", "MIT licensed", "MIT terms"],
    "BSD": ["BSD License", "3-clause BSD license", "2-clause BSD license", "BSD-3-Clause", "BSD-2-Clause", "BSD licensed"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL v3", "GPL v2", "GPL-3.0", "GPL-2.0", "GPL license", "under GPLv3", "under GPLv2",
            "the GPLv3", "the GPLv2", "GPLv3 license", "GPLv2 license"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL v3", "LGPL-3.0", "LGPL-2.1", "under LGPLv3", "the LGPLv3", "LGPLv3 license"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL v3", "AGPL-3.0", "under AGPLv3", "the AGPLv3", "AGPLv3 license"],
    "MPL": ["Mozilla Public License", "MPL 2.0", "MPL license", "under MPLv2"],
    "EPL": ["Eclipse Public License", "EPL 2.0", "EPL-1.0", "EPL license"],
    "ISC": ["ISC License", "ISC licensed", "Identifier: ISC", "License: ISC"],
    "Boost": ["Boost Software License", "BSL-1.0", "Boost license"],
    "Unlicense": ["The Unlicense", "unlicense.org", "Identifier: Unlicense", "released into the public domain", "dedicated to the public domain"],
    "CC BY": ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0", "Creative Commons Attribution License"],
    "CC BY-SA": ["CC BY-SA 4.0", "CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike"],
    "CC BY-NC": ["CC BY-NC 4.0", "CC BY-NC 3.0", "Creative Commons Attribution-NonCommercial"],
    "CC0": ["CC0 1.0", "CC0 license", "CC0 Universal", "under CC0"],
}
#: Sentences that name a licence; each is learned with every name.
PATTERNS = [
    "{}", "Licensed under the {}", "Released under the {}", "Distributed under the terms of the {}", "SPDX-License-Identifier: {}",
    "License: {}", "This project is available under the {}.", "See the {} for details",
]
#: Text about licences that grants nothing: things, and what is said about them.
THINGS = ["driving license", "fishing license", "license fee", "liquor license", "old license", "license plate", "license of the pilot", "public license hearing",
          "software license key", "general license office", "commons", "public domain debate"]
CLAIMS = ["The {} was revoked by the city", "She paid for the {} last week", "Read about the {} before you install the program", "No {} under the new rules"]
UNKNOWN = [
    "All sales are subject to the terms of the contract", "The bar lost its licence to serve drinks", "Creative writing in general",
    "Software is distributed to all schools free of charge", "Version 2.0 of the game is out", "The source code was lost",
    "She studied at MIT", "The Apache helicopter landed", "A boost for the economy", "The work was released in version 3.0", "Details are subject to the terms",
    *(claim.format(thing) for claim in CLAIMS for thing in THINGS),
]
#: More of them, to calibrate how likely a family must be.
UNSEEN = [
    "The photographer was licensed under the old rules", "A new version 3 was released under great pressure",
    "Public license plates are green", "He may not use this file again", "The creative director left in compliance with the law",
    "Permission is hereby refused", "Works by the sea were released", "The work is licensed to nobody",
    "The general public likes the software", "An eclipse was seen by the public", "The license was renewed under the terms of the treaty",
]
#: Texts with one of these are not taken for ordinary ones.
LICENCE_WORDS = "licen[cs]e|copyright|permission|spdx|gpl|apache|mozilla|eclipse|bsd|mit terms|cc0|cc by|creative commons|public domain|mpl|epl|bsl"
NONE = "unknown"
#: The share of ordinary texts that makes a word pair ordinary, and the share of a template that confirms it.
ORDINARY_SHARE = 0.01
OVERLAP = 0.6
#: Where a line is divided: between sentences, and before "and" and "or", which join the names of licences.
BETWEEN_PARTS = r"(?i)(?<=[.;!?])\s+(?=[^\s\d])|\s+(?=(?:and|or)\s)"


def word_pairs(text: Column) -> Column:
    """Pairs of neighbouring words of a text, as hashes; words are runs of a-z and 0-9, letter case and the spelling of "licence" aside."""
    words = F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), "[^a-z0-9]+")
    return let(words, lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
        lambda a, b: F.xxhash64(a, b)))


def _examples(spark: SparkSession) -> DataFrame:
    """(family, template, confirms, pairs): all examples; templates and names confirm a family, sentences made from names don't."""
    rows = [(f, t, True) for known in (TEMPLATES, NAMES) for f, ts in known.items() for t in ts]
    rows += [(f, p.format(name), False) for f, names in NAMES.items() for name in names for p in PATTERNS]
    rows += [(NONE, t, False) for t in UNKNOWN]
    return spark.createDataFrame(rows, "family string, template string, confirms boolean").withColumn(
        "pairs", F.filter(F.array_distinct(word_pairs(F.col("template"))), lambda p: p.isNotNull()))


def fit_notices(documents: DataFrame) -> tuple[DataFrame, float]:
    """The model, a table with one row per word pair, and the probability that a family must exceed.

    The table has pair, weights and intercepts by family, and the templates that
    hold the pair.  Pairs that are frequent in ordinary texts, which are all
    texts free of licence words, are left out.
    The probability is the highest that text gets which grants nothing and was
    not learned from, one half at least.
    """
    spark = documents.sparkSession
    examples = _examples(spark)
    learned = examples.where(F.col("family") != NONE).select(F.explode("pairs").alias("pair")).distinct()
    known = [r["pair"] for r in learned.collect()]
    held = F.array_distinct(F.filter(word_pairs(F.col("text")), lambda pair: pair.isin(known)))
    ordinary = documents.where(~F.lower("text").rlike(LICENCE_WORDS)).select(held.alias("held"))
    # a row without a pair counts the texts
    held = ordinary.select(F.explode(F.concat("held", F.array(F.lit(None).cast("long")))).alias("pair"))
    counts = {r["pair"]: r["count"] for r in held.groupBy("pair").count().collect()}
    least = max(1, ORDINARY_SHARE * counts.get(None, 0))
    features = learned.where(~F.col("pair").isin([p for p, n in counts.items() if p is not None and n > least]))
    names = sorted(str(r["pair"]) for r in features.collect())
    families = [NONE, *NAMES]

    vectorizer = CountVectorizerModel.from_vocabulary(names, inputCol="names", outputCol="features").setBinary(True)
    label = F.array_position(F.array(*(F.lit(f) for f in families)), F.col("family")) - 1
    training = examples.withColumn("names", F.col("pairs").cast("array<string>")).withColumn("label", label.cast("double"))
    fitted = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=200).fit(
        vectorizer.transform(training).select("label", "features").coalesce(1))
    weights = fitted.coefficientMatrix.toArray().T.tolist()
    table = spark.createDataFrame(
        [(int(n), [float(x) for x in w]) for n, w in zip(names, weights, strict=True)], "pair long, weights array<double>")
    held = examples.where("confirms").withColumn(
        "size", F.size(F.array_intersect("pairs", F.array(*(F.lit(int(n)) for n in names)))))
    held = held.select(F.explode("pairs").alias("pair"), F.struct("family", "template", "size").alias("t"))
    model = table.join(held.groupBy("pair").agg(F.collect_set("t").alias("templates")), "pair").withColumn(
        "intercepts", F.array(*(F.lit(float(b)) for b in fitted.interceptVector)))
    unseen = spark.range(1).select(F.explode(F.array(*(F.lit(t) for t in UNSEEN))).alias("t"))
    unseen = unseen.select("t", F.explode(F.array_distinct(word_pairs(F.col("t")))).alias("pair")).join(F.broadcast(model), "pair")
    named = _name(unseen.groupBy("t").agg(_logits().alias("logits"))).where(F.col("family") != NONE)
    return model, max(0.5, named.agg(F.max("probability")).first()[0] or 0.0)


def _logits() -> Column:
    """Aggregates the model rows of a notice's word pairs to one value per family."""
    return F.array(*(F.sum(F.get("weights", i)) + F.first(F.get("intercepts", i)) for i in range(len(NAMES) + 1)))


def _name(scored: DataFrame) -> DataFrame:
    """Add the most likely family and its probability to rows with `logits`."""
    best = F.array_max("logits")
    family = F.get(F.array(*(F.lit(f) for f in [NONE, *NAMES])), (F.array_position("logits", best) - 1).cast("int"))
    probability = 1 / F.aggregate("logits", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    return scored.withColumns({"family": family, "probability": probability})


def _parts(line: Column) -> Column:
    """The parts of a line, each led by the last word of the one before, so that no word pair is lost."""
    return let(F.split(line, BETWEEN_PARTS), lambda parts: F.transform(parts, lambda part, i: F.when(
        i > 0, F.concat(F.substring_index(F.get(parts, i - 1), " ", -1), F.lit(" "), part)).otherwise(part)))


def _judged(pairs: DataFrame, model: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Family, probability and best `match` among the family's templates for each of `keys`, whose word pairs are distinct."""
    scored = pairs.join(F.broadcast(model), "pair").groupBy(*keys).agg(
        *more, _logits().alias("logits"), F.flatten(F.collect_list("templates")).alias("held"))
    own = F.filter("held", lambda t: t["family"] == F.col("family"))
    compared = let(own, lambda ts: F.array_max(F.transform(F.array_distinct(ts), lambda t: F.struct(
        (F.size(F.filter(ts, lambda u: u == t)) / t["size"]).alias("overlap"), t["template"].alias("template")))))
    return _name(scored).withColumn("match", compared)


def find_notices(documents: DataFrame) -> DataFrame:
    """(doc_id, line, n_lines, family, probability, template, overlap): one row per licence notice.

    `line` counts from 0.  Neighbouring lines and parts of lines are one notice
    as long as they do not name different families, one of them with a notice
    that is complete by itself.  Notices whose most likely family is `unknown` or
    not likely enough, or of whose family no template is there by at least
    OVERLAP, are left out.  Null and empty texts have none; rows that share a
    doc_id are read as one text.
    """
    model, least = fit_notices(documents)
    likely = (F.col("family") != NONE) & (F.col("probability") > least)
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    parts = lines.select("doc_id", "line", F.posexplode(_parts(F.col("content"))).alias("part", "content"))
    pairs = parts.select("doc_id", "line", "part", F.explode(word_pairs(F.col("content"))).alias("pair"))
    telling = F.exists(F.slice("weights", 2, len(NAMES)), lambda w: w > 0)
    hits = pairs.join(F.broadcast(model.select("pair", telling.alias("telling"))), "pair")
    hits = hits.withColumn("telling", F.max("telling").over(Window.partitionBy("doc_id", "line"))).where("telling")

    parts = _judged(hits.select("doc_id", "line", "part", "pair").distinct(), model, ["doc_id", "line", "part"], F.collect_list("pair").alias("pairs"))
    complete = likely & F.coalesce(F.col("match.overlap") >= OVERLAP, F.lit(False))
    holders = F.array_distinct(F.transform("held", lambda t: t["family"]))  # a short part tells its family if no other has its pairs
    family = F.when(F.col("family") != NONE, F.col("family")).when(F.size(holders) == 1, F.get(holders, F.lit(0)))
    named = F.when(family.isNotNull(), F.struct(family.alias("family"), complete.alias("complete")))
    down = Window.partitionBy("doc_id").orderBy("line", "part")
    apart = F.coalesce(F.col("line") - F.lag("line").over(down) > 1, F.lit(True)).cast("int")
    parts = parts.select("doc_id", "line", "part", "pairs", named.alias("named"), apart.alias("apart")).withColumn("block", F.sum("apart").over(down))
    above = Window.partitionBy("doc_id", "block").orderBy("line", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.last("named", ignorenulls=True).over(above))
    differs = (F.col("named.family") != F.col("before.family")) & (F.col("named.complete") | F.col("before.complete"))
    begins = F.when((F.col("apart") == 1) | F.coalesce(differs, F.lit(False)), 1).otherwise(0)
    notices = parts.withColumn("begins", begins).withColumn("notice", F.sum("begins").over(down))

    pairs_once = notices.select("doc_id", "notice", "line", F.explode("pairs").alias("pair")).groupBy("doc_id", "notice", "pair").agg(
        F.min("line").alias("first"), F.max("line").alias("last"))
    found = _judged(pairs_once, model, ["doc_id", "notice"], F.min("first").alias("line"), (F.max("last") - F.min("first") + 1).alias("n_lines"))
    return found.where(likely & (F.col("match.overlap") >= OVERLAP)).select(
        "doc_id", "line", "n_lines", "family", "probability", "match.template", "match.overlap")
