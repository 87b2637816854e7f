"""License detection by ordered signature rules, in Spark's own functions throughout.

Texts are reduced to lower-case words with single spaces, and the rules' patterns match on those.
A rule's pattern runs only on texts that hold its keyword. A detection that lies within one of the
same or a higher rank is dropped; of detections with equal ends, the first rule's stays.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Matches that are gathered before they join the others.
RUN = 256

#: What separates words once A-Z are lower-case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that are always reported, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Rule:
    """``rank`` 0 is the strongest; ``pattern`` runs on words parted by single spaces."""

    label: str
    rank: int
    keyword: str
    pattern: str
    weight: float


#: Licenses: label, then keywords of which every match of the name has one,
#: then patterns for the name and the web address.
LICENSES = [
    ("apache-1.1", "apache", "apache (software )?licen[sc]e (version |v ?)?1 1", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache (software |public )?licen[sc]e ?(version |v ?)?2( 0)?", "apache org licenses license 2 0"),
    ("apache", "apache", "apache (software )?licen[sc]e", "apache org licenses"),
    ("mit", "mit l,expat l,x11 l", "(the )?(mit|expat|x11) licen[sc]e", "opensource org licenses? mit"),
    ("bsd-2-clause", "bsd", "(2 clause|two clause|simplified|freebsd) bsd( licen[sc]e)?|bsd 2 clause", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(3 clause|three clause|new|revised|modified) bsd( licen[sc]e)?|bsd 3 clause", "opensource org licenses? bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(4 clause|four clause|original) bsd( licen[sc]e)?|bsd 4 clause", "spdx org licenses bsd 4 clause"),
    ("bsd", "bsd", "bsd( style)? licen[sc]e", "opensource org licenses? bsd"),
    ("gpl-1.0", "general public,gpl", "gnu general public licen[sc]e (version |v ?)?1( 0)?", "gnu org licenses (old licenses )?gpl 1 0"),
    ("gpl-2.0", "general public,gpl", "(gnu )?general public licen[sc]e (version |v ?)?2( 0)?|gpl ?(version |v ?)?2", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "general public,gpl", "(gnu )?general public licen[sc]e (version |v ?)?3( 0)?|gpl ?(version |v ?)?3", "gnu org licenses gpl 3 0"),
    ("gpl", "general public,gpl", "(gnu )?general public licen[sc]e", "gnu org licenses (old licenses )?gpl"),
    ("lgpl-2.0", "general public,lgpl", "(gnu )?library general public licen[sc]e( (version |v ?)?2( 0)?)?", "gnu org licenses (old licenses )?lgpl 2 0"),
    ("lgpl-2.1", "general public,lgpl", "(gnu )?lesser general public licen[sc]e (version |v ?)?2 1|lgpl ?(version |v ?)?2 1", "gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "general public,lgpl", "(gnu )?lesser general public licen[sc]e (version |v ?)?3( 0)?|lgpl ?(version |v ?)?3", "gnu org licenses lgpl 3 0"),
    ("lgpl", "general public,lgpl", "(gnu )?lesser general public licen[sc]e", "gnu org licenses lgpl"),
    ("agpl-3.0", "affero,agpl", "(gnu )?affero general public licen[sc]e( (version |v ?)?3( 0)?)?|agpl ?(version |v ?)?3", "gnu org licenses agpl 3 0"),
    ("gfdl-1.1", "free documentation", "gnu free documentation licen[sc]e (version |v ?)?1 1", "gnu org licenses (old licenses )?fdl 1 1"),
    ("gfdl-1.2", "free documentation", "gnu free documentation licen[sc]e (version |v ?)?1 2", "gnu org licenses (old licenses )?fdl 1 2"),
    ("gfdl-1.3", "free documentation", "gnu free documentation licen[sc]e (version |v ?)?1 3", "gnu org licenses fdl 1 3"),
    ("gfdl", "free documentation", "gnu free documentation licen[sc]e", "gnu org licenses fdl"),
    ("mpl-1.0", "mozilla", "mozilla public licen[sc]e (version |v ?)?1 0", "mozilla org mpl 1 0"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e (version |v ?)?1 1", "mozilla org mpl( mpl)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[sc]e (version |v ?)?2( 0)?", "mozilla org mpl 2 0"),
    ("mpl", "mozilla", "mozilla public licen[sc]e", "mozilla org mpl"),
    ("epl-1.0", "eclipse", "eclipse public licen[sc]e (version |v ?)?1( 0)?", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse public licen[sc]e (version |v ?)?2( 0)?", "eclipse org legal epl (2 0|v20)"),
    ("epl", "eclipse", "eclipse public licen[sc]e", "eclipse org legal epl"),
    ("cddl-1.0", "common development", "common development and distribution licen[sc]e( (version |v ?)?1 0)?", "opensource org licenses? cddl 1 0"),
    ("cpl-1.0", "common public", "common public licen[sc]e( (version |v ?)?1 0)?", "opensource org licenses? cpl 1 0"),
    ("eupl-1.1", "european union", "european union public licen[sc]e (version |v ?)?1 1", "joinup ec europa eu software page eupl"),
    ("eupl-1.2", "european union", "european union public licen[sc]e (version |v ?)?1 2", "eupl eu 1 2"),
    ("eupl", "european union", "european union public licen[sc]e", "eupl eu"),
    ("artistic-1.0", "artistic", "(perl )?artistic licen[sc]e (version |v ?)?1( 0)?", "opensource org licenses? artistic( license)? 1 0"),
    ("artistic-2.0", "artistic", "artistic licen[sc]e (version |v ?)?2( 0)?", "opensource org licenses? artistic( license)? 2 0"),
    ("artistic", "artistic", "(perl )?artistic licen[sc]e", "opensource org licenses? artistic"),
    ("bsl-1.0", "boost", "boost software licen[sc]e( (version |v ?)?1 0)?", "boost org license 1 0"),
    ("busl-1.1", "business source", "business source licen[sc]e( (version |v ?)?1 1)?", "mariadb com bsl11"),
    ("isc", "isc l", "isc licen[sc]e", "opensource org licenses? isc"),
    ("zlib", "zlib", "zlib( libpng)? licen[sc]e", "zlib net zlib license"),
    ("psf-2.0", "python software", "python software foundation licen[sc]e( (version |v ?)?2( 0)?)?", "docs python org 3 license"),
    ("php-3.01", "php", "php licen[sc]e( (version |v ?)?3 01)?", "php net license 3 01"),
    ("postgresql", "postgresql", "postgresql licen[sc]e", "opensource org licenses? postgresql"),
    ("openssl", "openssl", "openssl licen[sc]e", "openssl org source license"),
    ("unlicense", "unlicen,released into", "the unlicen[sc]e|released into the public domain", "unlicense org"),
    ("wtfpl", "do what the", "do what the fuck you want to public licen[sc]e", "wtfpl net"),
    ("ofl-1.1", "open font", "(sil )?open font licen[sc]e( (version |v ?)?1 1)?", "scripts sil org ofl"),
    ("odbl-1.0", "open database", "(odc )?open database licen[sc]e( (version |v ?)?1 0)?", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "open data", "open data commons attribution licen[sc]e( (version |v ?)?1 0)?", "opendatacommons org licenses by"),
    ("pddl-1.0", "public domain", "public domain dedication and licen[sc]e", "opendatacommons org licenses pddl"),
    ("ogl-uk-3.0", "open government", "open government licen[sc]e( (version |v ?)?3 0)?", "nationalarchives gov uk doc open government licen[sc]e"),
    ("cc0-1.0", "cc0,creative commons", "cc0( 1 0)?|creative commons zero", "creativecommons org publicdomain zero 1 0"),
    ("upl-1.0", "universal permissive", "universal permissive licen[sc]e", "opensource org licenses? upl"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", "opensource org licenses? ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", "opensource org licenses? ms rl"),
]

#: Terms of Creative Commons licenses: label, words of the name, words of the short form.
CREATIVE_COMMONS = [
    ("cc-by-nc-nd", "attribution non ?commercial no ?deriv(ative)?s( works)?", "by nc nd"),
    ("cc-by-nc-sa", "attribution non ?commercial share ?alike", "by nc sa"),
    ("cc-by-nc", "attribution non ?commercial", "by nc"),
    ("cc-by-nd", "attribution no ?deriv(ative)?s( works)?", "by nd"),
    ("cc-by-sa", "attribution share ?alike", "by sa"),
    ("cc-by", "attribution", "by"),
]

#: Creative Commons versions.
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

#: Sentences that show a license without its name, and general notices: label, rank, keyword, pattern, weight.
NOTICES = [
    ("mit", 1, "free of charge", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("isc", 1, "permission to use", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("bsd", 1, "redistribution and use", "redistribution and use in source and binary forms with or without modification", 1.0),
    ("bsd-3-clause", 1, "endorse or promote", "may be used to endorse or promote products derived from", 0.9),
    ("gpl", 1, "free software foundation", "redistribute it and or modify it under the terms of the gnu general public licen[sc]e", 1.0),
    ("gpl", 2, "general public license", "general public license", 0.8),
    ("public-domain", 2, "public domain", "(is|are|placed) in(to)? the public domain", 0.7),
    ("no-warranty", 3, "without warrant", "without warranty of any kind|without warranties or conditions", 0.4),
    ("reserved", 3, "rights reserved", "all rights reserved", 0.6),
    ("copyright", 4, "copyright", "copyright( c)? (19|20)[0-9]{2}", 0.3),
    ("proprietary", 3, "proprietary", "proprietary and confidential|confidential and proprietary", 0.7),
    ("no-redistribution", 3, "without permission", "(reproduction|redistribution|reproduced)( in whole or in part)? without permission", 0.6),
]


def rules() -> list[Rule]:
    """Every rule in order. Each license gives one for its tag, address, grant and name."""
    names = list(LICENSES)
    for version in ["", *CREATIVE_COMMONS_VERSIONS]:
        digits = "".join(f" {part}" for part in version.split(".") if part)
        names += [
            (
                f"{label}-{version}".strip("-"),
                "creative commons,cc attribution,cc by",
                f"(creative commons|cc) ({name}|{short}){digits}",
                f"creativecommons org licenses {short}{digits}",
            )
            for label, name, short in CREATIVE_COMMONS
        ]
    found = [Rule(*notice) for notice in NOTICES]
    for label, keywords, name, address in names:
        tag = label.replace("-", " ").replace(".", " ")
        found += [
            Rule(label, 0, "spdx", f"spdx license identifier {tag}( only| or later)?", 1.0),
            Rule(label, 1, " ".join(address.split(" ")[:2]), address, 0.95),
            Rule(label, 1, "licensed under", f"licensed under( the)?( terms of)?( the)? ({name})", 0.95),
            Rule(label, 2, keywords, name, 0.8),
        ]
    return sorted(found, key=lambda rule: rule.rank)


def _count_words(text: Column) -> Column:
    """Words in a text that has one space before each."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _folded(items: Column, start: Column, found_type: str, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step`` finds as it goes through ``items``; it takes a state and an item to ``state, found``.

    An array is copied whenever it grows, so items are gone through in runs: the finds of a run are
    gathered first, and those of all runs are joined at the end. A null find adds nothing.
    """

    def one(held: Column, item: Column) -> Column:
        new = step(held["state"], item)
        found = F.when(new["found"].isNull(), held["found"]).otherwise(F.array_append(held["found"], new["found"]))
        return F.struct(new["state"].alias("state"), found.alias("found"))

    def runs(items: Column) -> Column:
        def next_run(held: Column, place: Column) -> Column:
            within = F.struct(held["state"].alias("state"), F.array().cast(f"array<{found_type}>").alias("found"))
            return _once(
                F.reduce(F.slice(items, place, F.lit(RUN)), within, one),
                lambda new: F.struct(new["state"].alias("state"), F.array_append(held["found"], new["found"]).alias("found")),
            )

        first = F.struct(start.alias("state"), F.array().cast(f"array<array<{found_type}>>").alias("found"))
        places = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(RUN))
        return F.flatten(F.reduce(places, first, next_run)["found"])

    return _once(items, runs)


def _spans(spaced: Column, pattern: Column) -> Column:
    """Where a pattern's matches start and end, in words. The text between matches gives the places."""
    whole = F.concat(F.lit(" ("), pattern, F.lit(")(?= )"))
    pairs = F.arrays_zip(
        F.split(spaced, whole, -1).alias("before"), F.regexp_extract_all(spaced, whole, F.lit(0)).alias("match")
    )

    def step(at: Column, pair: Column) -> Column:
        start = at + _count_words(pair["before"])
        end = start + _count_words(pair["match"])
        span = F.when(pair["match"].isNotNull(), F.struct(start.alias("start"), end.alias("end")))
        return F.struct(F.coalesce(end, at).alias("state"), span.alias("found"))

    return _folded(pairs, F.lit(0), "struct<start:int,end:int>", step)


def _uncontained(found: Column) -> Column:
    """Detections that lie in no other of the same or a higher rank, from start to end."""
    ordered = F.array_sort(found)

    def step(reach: Column, one: Column) -> Column:
        hidden = F.array_max(F.slice(reach, F.lit(1), one["rank"] + 1)) >= -one["minus_end"]
        further = F.transform(reach, lambda end, rank: F.when(rank == one["rank"], F.greatest(end, -one["minus_end"])).otherwise(end))
        return F.struct(F.when(hidden, reach).otherwise(further).alias("state"), F.when(~hidden, one).alias("found"))

    ranks = 1 + max(rule.rank for rule in rules())
    return _folded(ordered, F.array(*[F.lit(-1)] * ranks), DETECTION, step)


#: A detection. Its fields' order sorts by start, longest first, then by the rules' order.
DETECTION = "struct<start:int,minus_end:int,place:int,rank:int,label:string,weight:double>"

#: Every keyword holds one of these; texts without any need no further look.
STEMS = "licen|spdx|gpl|bsd|apache|mozilla|public|cc|copyright|rights reserved|permission|warrant| org|proprietary|redistribution|promote|free|mit l|expat l|x11 l|isc l|zlib|php|postgresql|openssl|artistic|boost|eclipse|microsoft|unlicen|open |creative|common|python|business source|affero|european union|released into|do what the|universal permissive| eu | gov | net | com |joinup|scripts"


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spaced`` (the text's lower-case words, a space on either side of each) and
    ``detections``, the surviving matches of all rules: start and end in words, label, rank, weight.

    A null or empty text has no words and no detections.
    """
    table = rules()
    keywords = sorted({word for rule in table for word in rule.keyword.split(",")})
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.trim(F.regexp_replace(lowered, SEPARATORS, " "))
    spaced = docs.withColumn("spaced", F.when(words == "", F.lit(" ")).otherwise(F.concat(F.lit(" "), words, F.lit(" "))))
    whole = F.col("spaced")
    signatures = F.array(
        *[
            F.struct(
                F.lit(place).alias("place"),
                F.lit(rule.rank).alias("rank"),
                F.lit(rule.label).alias("label"),
                F.lit(rule.weight).alias("weight"),
                F.array(*map(F.lit, rule.keyword.split(","))).alias("keywords"),
                F.lit(rule.pattern).alias("pattern"),
            )
            for place, rule in enumerate(table)
        ]
    )
    present = F.filter(F.array(*map(F.lit, keywords)), lambda word: F.contains(whole, word))
    gated = spaced.withColumn("_present", F.when(whole.rlike(STEMS), present))
    chosen = F.filter(signatures, lambda rule: F.arrays_overlap(rule["keywords"], F.col("_present")))
    found = F.flatten(
        F.transform(
            chosen,
            lambda rule: F.transform(
                _spans(whole, rule["pattern"]),
                lambda span: F.struct(
                    span["start"].alias("start"),
                    (-span["end"]).alias("minus_end"),
                    rule["place"].alias("place"),
                    rule["rank"].alias("rank"),
                    rule["label"].alias("label"),
                    rule["weight"].alias("weight"),
                ),
            ),
        )
    )
    none = F.array().cast(f"array<{DETECTION}>")
    return gated.withColumn(
        "detections", F.when(F.size("_present") > 0, _uncontained(found)).otherwise(none)
    ).drop("_present")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of the base phrases."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    whole = F.col("spaced")
    no_places = F.array().cast("array<int>")
    places = [
        F.when(F.contains(whole, F.lit(f" {phrase} ")), F.transform(_spans(whole, F.lit(phrase)), lambda x: x["start"])).otherwise(no_places)
        for phrase in BASE_PHRASES
    ]
    found = scan(docs).select(
        "doc_id", (_count_words(whole) - 1).cast("long").alias("n_words"), "detections", F.array(*places).alias("_places")
    )
    starts = F.flatten("_places")
    base = F.filter(
        F.array(*[F.when(F.size(F.col("_places")[k]) > 0, F.lit(label)) for k, label in enumerate(BASE_PHRASES.values())]),
        lambda label: label.isNotNull(),
    )
    labels = F.transform("detections", lambda one: one["label"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, labels))), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda one: one["weight"])), F.lit(0.0)).alias("score"),
    )
