"""Licence mentions in texts, found by ordered signature rules written as Spark expressions.

A rule has a keyword that must stand in the text before its regular expression
is tried, and a priority.  Rules overlap: the name of a licence often lies
inside a longer notice that says more precisely which one it is.  A detection
is dropped when it lies within one of higher priority, or within a longer one of
equal priority.  Everything runs as built-in functions inside Spark.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Phrases that name a licence wherever their words stand side by side.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Words that are a licence's name only beside another licence's, as in "MIT or GPL".
BESIDE = "{0}(?= (and|or) (the )?(gnu )?({1}))|(?<=({1})( licen[cs]e)?( v?[1-4])?( [0-9])? (and|or) (the )?){0}"

#: Names: ``label: other words for it``, each as a regular expression over lower-case words set apart by one blank.
NAMES = {
    "mit": "mit( x11| expat)?( style| type)? licen[cs]ed?|" + BESIDE.format("mit", "[al]?gpl|apache|bsd|mpl") + "|expat licen[cs]e|x11 licen[cs]e|licen[cs]ed under (the )?mit",
    "mit-0": "mit 0|mit no attribution",
    "apache": "apache( software)?( style)? licen[cs]ed?|" + BESIDE.format("apache", "[al]?gpl|mit|bsd|mpl"),
    "apache-1.0": "apache (software )?licen[cs]e (version |v)?1 0|apache 1 0",
    "apache-1.1": "apache (software )?licen[cs]e (version |v)?1 1|apache 1 1",
    "apache-2.0": "apache (software )?licen[cs]e (version |v)?2( 0)?|apache v?2( 0)?|licen[cs]ed under (the )?apache",
    "gpl": "gpl( licen[cs]ed?)?|general public licen[cs]e|gnu (public )?licen[cs]e",
    "gpl-1.0": "gpl( licen[cs]e)? ?(version |v)?1( 0)?|general public licen[cs]e (version |v)1",
    "gpl-2.0": "gpl( licen[cs]e)? ?(version |v)?2( 0)?|general public licen[cs]e (version |v)2",
    "gpl-3.0": "gpl( licen[cs]e)? ?(version |v)?3( 0)?|general public licen[cs]e (version |v)3",
    "lgpl": "lgpl( licen[cs]ed?)?|lesser gpl|(lesser|library) general public licen[cs]e",
    "lgpl-2.0": "lgpl ?(version |v)?2( 0)?|(lesser|library) general public licen[cs]e (version |v)2( 0)?",
    "lgpl-2.1": "lgpl ?(version |v)?2 1|lesser general public licen[cs]e (version |v)2 1",
    "lgpl-3.0": "lgpl ?(version |v)?3( 0)?|lesser general public licen[cs]e (version |v)3",
    "agpl-3.0": "agpl( ?(version |v)?3( 0)?)?|affero general public licen[cs]e( (version |v)3)?|affero gpl|agpl licen[cs]ed?",
    "gfdl": "gfdl|free documentation licen[cs]e",
    "bsd": "bsd licen[cs]ed?|bsd (style|type|like)( licen[cs]ed?)?|" + BESIDE.format("bsd", "[al]?gpl|mit|apache|mpl") + "|licen[cs]ed under (the )?bsd|berkeley software distribution",
    "bsd-2-clause": "bsd 2( clause)?|(simplified|freebsd|2 clause|two clause) bsd|freebsd licen[cs]e",
    "bsd-3-clause": "bsd 3( clause)?|(modified|new|revised|3 clause|three clause) bsd",
    "bsd-4-clause": "bsd 4( clause)?|(original|4 clause|four clause) bsd",
    "isc": "isc( style)? licen[cs]ed?|internet systems consortium licen[cs]e",
    "zlib": "zlib( libpng)?( style)? licen[cs]ed?",
    "libpng": "libpng licen[cs]e",
    "mpl-1.0": "mpl ?1 0|mozilla public licen[cs]e (version |v)?1 0",
    "mpl-1.1": "mpl ?1 1|mozilla public licen[cs]e (version |v)?1 1",
    "mpl-2.0": "mpl ?(version |v)?2( 0)?|mpl licen[cs]ed?|under (the )?mpl|mozilla licen[cs]e|mozilla public licen[cs]e( (version |v)?2( 0)?)?",
    "epl-1.0": "epl ?1( 0)?|eclipse public licen[cs]e (version |v)?1( 0)?",
    "epl-2.0": "epl ?(version |v)?2( 0)?|epl licen[cs]ed?|under (the )?epl|eclipse licen[cs]e|eclipse public licen[cs]e( (version |v)?2( 0)?)?",
    "edl": "eclipse distribution licen[cs]e",
    "cddl": "cddl( ?1 [01])?|common development and distribution licen[cs]e",
    "cpl-1.0": "common public licen[cs]e",
    "ipl-1.0": "ibm public licen[cs]e",
    "eupl": "eupl( ?1 [012])?|european union public licen[cs]e",
    "osl-3.0": "open software licen[cs]e",
    "afl-3.0": "academic free licen[cs]e",
    "ecl-2.0": "educational community licen[cs]e",
    "artistic": "(clarified )?artistic licen[cs]e( 2 0)?",
    "perl": "same terms as perl( itself)?",
    "python": "python software foundation licen[cs]e|psf licen[cs]e",
    "php": "php licen[cs]e( (version )?3 01?)?",
    "ruby": "ruby licen[cs]e|same terms as ruby",
    "postgresql": "postgresql licen[cs]e",
    "openssl": "openssl licen[cs]e",
    "curl": "curl licen[cs]e",
    "ntp": "ntp licen[cs]e",
    "boost-1.0": "boost software licen[cs]e( (version )?1 0)?",
    "ms-pl": "ms pl|microsoft public licen[cs]e",
    "ms-rl": "ms rl|microsoft reciprocal licen[cs]e",
    "mulan-2.0": "mulan (psl|permissive software licen[cs]e)( v?2)?",
    "unlicense": "unlicen[cs]e",
    "wtfpl": "wtfpl|do what the fuck you want to public licen[cs]e",
    "beerware": "beer ?ware( licen[cs]e)?",
    "json": "json licen[cs]e",
    "sleepycat": "sleepycat licen[cs]e|berkeley database licen[cs]e",
    "sil-ofl": "(sil )?open font licen[cs]e( (version )?1 1)?|ofl 1 1",
    "bitstream-vera": "bitstream vera",
    "odbl": "odbl|open database licen[cs]e",
    "odc-by": "odc by|open data commons attribution",
    "pddl": "pddl|public domain dedication and licen[cs]e",
    "cdla-permissive": "cdla permissive|community data licen[cs]e agreement permissive",
    "cdla-sharing": "cdla sharing|community data licen[cs]e agreement sharing",
    "cc": "creative commons",
    "cc0": "cc0( 1 0)?|cc zero|creative commons zero",
    "cc-by": "cc by( [1-4] [05])?|creative commons attribution( [1-4] [05])?",
    "cc-by-sa": "cc by sa( [1-4] [05])?|creative commons attribution share ?alike( [1-4] [05])?",
    "cc-by-nd": "cc by nd( [1-4] [05])?|creative commons attribution no ?deriv(atives|s)?( [1-4] [05])?",
    "cc-by-nc": "cc by nc( [1-4] [05])?|creative commons attribution non ?commercial( [1-4] [05])?",
    "cc-by-nc-sa": "cc by nc sa( [1-4] [05])?|creative commons attribution non ?commercial share ?alike( [1-4] [05])?",
    "cc-by-nc-nd": "cc by nc nd( [1-4] [05])?|creative commons attribution non ?commercial no ?deriv(atives|s)?( [1-4] [05])?",
    "sspl": "sspl|server side public licen[cs]e",
    "busl": "busl( 1 1)?|business source licen[cs]e( 1 1)?",
    "elastic": "elastic licen[cs]e( 2 0)?",
    "commons-clause": "commons clause",
    "polyform": "polyform (noncommercial|shield|strict|small business|free trial|internal use|perimeter)",
    "openrail": "openrail( m| s)?|responsible ai licen[cs]e",
    "apsl": "apsl( ?[12] [0-2])?|apple public source licen[cs]e",
    "aal": "attribution assurance licen[cs]e",
    "adobe": "adobe (glyph list|source code) licen[cs]e",
    "afmparse": "afmparse licen[cs]e",
    "aladdin": "aladdin free public licen[cs]e",
    "anti-996": "anti 996 licen[cs]e",
    "apl-1.0": "adaptive public licen[cs]e",
    "blueoak-1.0": "blue ?oak( model)? licen[cs]e",
    "bittorrent": "bittorrent open source licen[cs]e",
    "borceux": "borceux licen[cs]e",
    "bsd-0-clause": "0bsd|zero clause bsd|bsd (0|zero) clause",
    "bsd-1-clause": "bsd 1 clause|(1|one) clause bsd",
    "bsd-protection": "bsd protection licen[cs]e",
    "bzip2": "bzip2 licen[cs]e",
    "caldera": "caldera licen[cs]e",
    "catosl": "computer associates trusted open source licen[cs]e",
    "cecill": "cecill( [abc])?( licen[cs]e)?",
    "cern-ohl": "cern ohl( [psw])?|cern open hardware licen[cs]e",
    "clartistic": "clarified artistic licen[cs]e",
    "cnri": "cnri( python| jython)? licen[cs]e",
    "condor": "condor public licen[cs]e",
    "copyfree": "copyfree licen[cs]e",
    "cpal-1.0": "cpal|common public attribution licen[cs]e",
    "cpol": "cpol|code project open licen[cs]e",
    "cua-opl": "cua office public licen[cs]e",
    "d-fsl": "d fsl|deutsche freie software lizenz|german free software licen[cs]e",
    "doc": "doc software licen[cs]e",
    "efl": "eiffel forum licen[cs]e",
    "entessa": "entessa public licen[cs]e",
    "erlang": "erlang public licen[cs]e",
    "eudatagrid": "eu datagrid software licen[cs]e",
    "frameworx": "frameworx open licen[cs]e",
    "freetype": "freetype( project)? licen[cs]e|ftl licen[cs]e",
    "functional-source": "functional source licen[cs]e",
    "gemma": "gemma (licen[cs]e|terms of use)",
    "glide": "3dfx glide licen[cs]e|glide general public licen[cs]e",
    "gsoap": "gsoap public licen[cs]e",
    "hippocratic": "hippocratic licen[cs]e",
    "hpnd": "hpnd|historical permission notice and disclaimer",
    "icu": "icu licen[cs]e",
    "ijg": "ijg licen[cs]e|independent jpeg group licen[cs]e",
    "imagemagick": "imagemagick licen[cs]e",
    "info-zip": "info zip licen[cs]e",
    "intel": "intel (open source|simplified software) licen[cs]e",
    "interbase": "interbase public licen[cs]e",
    "ipa": "ipa font licen[cs]e",
    "jasper": "jasper licen[cs]e",
    "latex": "lppl( ?1 [0-3]c?)?|latex project public licen[cs]e",
    "libtiff": "libtiff licen[cs]e",
    "liliq": "liliq( p| r)?",
    "llama": "llama( [2-4]( [0-9])?)? community licen[cs]e",
    "lucent": "lucent public licen[cs]e",
    "miros": "miros licen[cs]e",
    "motosoto": "motosoto licen[cs]e",
    "multics": "multics licen[cs]e",
    "nasa": "nasa open source agreement",
    "naumen": "naumen public licen[cs]e",
    "ncsa": "(university of illinois )?ncsa( open source)? licen[cs]e",
    "netcdf": "netcdf licen[cs]e",
    "nethack": "nethack general public licen[cs]e",
    "netscape": "netscape public licen[cs]e|npl 1 [01]",
    "nokia": "nokia open source licen[cs]e",
    "nposl-3.0": "non profit open software licen[cs]e",
    "oclc": "oclc research public licen[cs]e",
    "ogl": "open government licen[cs]e",
    "oldap": "openldap public licen[cs]e|openldap licen[cs]e",
    "open-game": "open game licen[cs]e",
    "open-publication": "open publication licen[cs]e",
    "opencontent": "opencontent licen[cs]e|open content licen[cs]e",
    "parity": "parity public licen[cs]e",
    "phorum": "phorum licen[cs]e",
    "prosperity": "prosperity public licen[cs]e",
    "qpl": "qpl( ?1 0)?|q public licen[cs]e",
    "rpl": "reciprocal public licen[cs]e",
    "rpsl": "realnetworks public source licen[cs]e",
    "ricoh": "ricoh source code public licen[cs]e",
    "scea": "scea shared source licen[cs]e",
    "sgi": "sgi free software licen[cs]e",
    "simpl": "simple public licen[cs]e",
    "sissl": "sissl|sun industry standards source licen[cs]e",
    "spl": "sun public licen[cs]e",
    "tcl": "tcl( tk)? licen[cs]e",
    "tmate": "tmate open source licen[cs]e",
    "unicode": "unicode( data files and software)? licen[cs]e",
    "upl-1.0": "universal permissive licen[cs]e",
    "vim": "vim licen[cs]e",
    "vsl": "vovida software licen[cs]e",
    "w3c": "w3c( software)?( notice and)? licen[cs]e",
    "watcom": "sybase open watcom public licen[cs]e",
    "wxwindows": "wxwindows( library)? licen[cs]e|wxwidgets licen[cs]e",
    "xfree86": "xfree86 licen[cs]e",
    "yahoo": "yahoo public licen[cs]e",
    "zend": "zend( engine)? licen[cs]e",
    "zpl": "zope public licen[cs]e",
    "public-domain": "(released|placed|dedicated|is) (in|into|to) the public domain",
    "proprietary": "all rights reserved|proprietary and confidential|unauthorized copying of this file",
}

#: Notices: sentences of licence texts that tell which one it is without naming it.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mit-0": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files.{0,400}without restriction including without limitation the rights.{0,160}to permit persons to whom the software is furnished to do so the software is provided",
    "isc": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-3-clause": "redistribution and use in source and binary forms with or without modification are permitted.{0,900}neither the name of.{0,200}may be used to endorse or promote",
    "bsd-4-clause": "redistribution and use in source and binary forms with or without modification are permitted.{0,900}all advertising materials mentioning features",
    "apache-2.0": "you may not use this file except in compliance with the licen[cs]e",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e",
    "gpl-2.0-or-later": "under the terms of the gnu general public licen[cs]e.{0,80}either version 2 of the licen[cs]e or.{0,20}any later version",
    "gpl-3.0-or-later": "under the terms of the gnu general public licen[cs]e.{0,80}either version 3 of the licen[cs]e or.{0,20}any later version",
    "lgpl": "under the terms of the gnu (lesser|library) general public licen[cs]e",
    "agpl-3.0": "under the terms of the gnu affero general public licen[cs]e",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public licen[cs]e",
    "epl-2.0": "this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e",
    "zlib": "this software is provided as is without any express or implied warranty in no event will the authors be held liable",
    "boost-1.0": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "wtfpl": "everyone is permitted to copy and distribute verbatim or modified copies of this licen[cs]e document and changing it is allowed",
    "sil-ofl": "this font software is licen[cs]ed under the sil open font licen[cs]e",
    "cc0": "to the extent possible under law.{0,120}waived all copyright",
    "proprietary": "this (software|document|file) (is|contains) (the )?(confidential|proprietary)",
}

#: Declarations: a tag and the identifier after it, which need no interpretation.
TAGS = {
    "mit": "mit", "apache-2.0": "apache 2 0", "gpl-2.0": "gpl 2 0( only)?", "gpl-3.0": "gpl 3 0( only)?",
    "gpl-2.0-or-later": "gpl 2 0 or later", "gpl-3.0-or-later": "gpl 3 0 or later", "lgpl-2.1": "lgpl 2 1( only| or later)?",
    "lgpl-3.0": "lgpl 3 0( only| or later)?", "agpl-3.0": "agpl 3 0( only| or later)?", "bsd-2-clause": "bsd 2 clause",
    "bsd-3-clause": "bsd 3 clause", "isc": "isc", "mpl-2.0": "mpl 2 0", "epl-2.0": "epl 2 0", "zlib": "zlib",
    "boost-1.0": "bsl 1 0", "unlicense": "unlicense", "cc0": "cc0 1 0", "cc-by": "cc by 4 0", "cc-by-sa": "cc by sa 4 0",
}

#: Priorities of the three groups of rules: what says more precisely what holds wins.
PRIORITY = {"name": 1, "notice": 2, "tag": 3}


#: Every text with a detection has a word, or a run of words, that begins with one of these; they are looked for first.
HINTS = (
    "licen", "unlicen", "gpl", "lgpl", "agpl", "bsd", "mpl", "epl", "cddl", "eupl", "pddl", "sspl", "busl", "wtfpl", "odbl", "gfdl", "cdla", "ofl 1 1", "apache 2", "mit 0", "mit no",
    "ms pl", "ms rl", "mulan", "odc by", "cc by", "cc0", "cc zero", "creative commons", "commons clause", "open data", "beerware", "beer ware", "same terms as", "public domain", "rights reserved", "proprietary",
    "unauthorized copying", "permission", "redistribution and use", "bitstream vera", "openrail", "polyform", "berkeley software", "software is provided",
    "0bsd", "apache 1", "apache v2", "apache and", "apache or", "mit and", "mit or", "apsl", "cecill", "cern ohl", "cpal", "cpol", "d fsl", "deutsche freie", "gemma terms", "hpnd", "lppl", "liliq", "lesser gpl", "affero gpl",
    "nasa open source", "npl 1", "qpl", "sissl", "copyright", "verbatim", "accompanying materials", "free software", "confidential",
)


def _keyword(pattern: str) -> str:
    """The longest plain text that every match of ``pattern`` holds."""
    while "(" in pattern:
        pattern = re.sub(r"\([^()]*\)\??", "\0", pattern)
    return max(re.sub(r"\[[^]]*\]|.\?|\.\{[^}]*\}", "\0", pattern).split("\0"), key=len).strip()


def signature_rules() -> list[tuple[str, str, int, str]]:
    """All rules as ``(keyword, pattern, priority, label)``, one for each way to word a label."""
    rules = []
    for group, table in (("name", NAMES), ("notice", NOTICES), ("tag", {k: f"spdx license identifier ({v})" for k, v in TAGS.items()})):
        for label, pattern in table.items():
            rules += [(_keyword(way), f" (?:{way})(?= )", PRIORITY[group], label) for way in _ways(pattern)]
    return rules


def _ways(pattern: str) -> list[str]:
    """The alternatives of a pattern that are not inside brackets."""
    ways, depth = [""], 0
    for c in pattern:
        depth += (c == "(") - (c == ")")
        if c == "|" and not depth:
            ways.append("")
        else:
            ways[-1] += c
    return ways


RULE = StructType([StructField("keyword", StringType()), StructField("pattern", StringType()), StructField("priority", IntegerType()), StructField("label", StringType())])


def _phrase_starts(words: Column) -> Column:
    """``(at, label)`` of every place where a base phrase's words stand consecutively."""

    def label_at(words: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, label in BASE_PHRASES.items():
            match = F.lit(True)
            for step, word in enumerate(phrase.split()):
                match = match & (F.get(words, i + step) == word)
            found = F.when(match, F.lit(label)).otherwise(found)
        return F.struct(i.cast("long").alias("at"), found.alias("label"))

    def labels(words: Column) -> Column:
        return F.filter(F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda i: label_at(words, i)), lambda x: x["label"].isNotNull())

    # as the element of an array the words are split once, not for every place
    return F.flatten(F.transform(F.array(words), labels))


def _detections(text: Column, rules: Column) -> Column:
    """Every match of every rule whose keyword is in the text, with its first and last position."""

    def matches(rule: Column) -> Column:
        return F.aggregate(
            F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
            F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<first:int,last:int,priority:int,label:string>>").alias("found")),
            lambda state, match: F.struct(
                (F.call_function("locate", F.concat(match, F.lit(" ")), text, state["next"]) + F.length(match) - 1).alias("next"),
                F.concat(state["found"], F.array(F.struct(
                    F.call_function("locate", F.concat(match, F.lit(" ")), text, state["next"]).alias("first"),
                    (F.call_function("locate", F.concat(match, F.lit(" ")), text, state["next"]) + F.length(match) - 1).alias("last"),
                    rule["priority"].alias("priority"), rule["label"].alias("label"),
                ))).alias("found"),
            ),
            lambda state: state["found"],
        )

    return F.flatten(F.transform(F.filter(rules, lambda r: F.contains(text, r["keyword"])), matches))


def _standing(found: Column) -> Column:
    """Detections that do not lie within one of higher priority, or a longer one of equal priority."""

    def within(a: Column, b: Column) -> Column:
        longer = (b["last"] - b["first"]) > (a["last"] - a["first"])
        return (b["first"] <= a["first"]) & (b["last"] >= a["last"]) & ((b["priority"] > a["priority"]) | (b["priority"] == a["priority"]) & longer)

    # as the element of an array the detections are made once, not for every comparison
    return F.flatten(F.transform(F.array(found), lambda all: F.filter(all, lambda a: ~F.exists(all, lambda b: within(a, b)))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels of every text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (the smallest and largest word number
    where one starts, else null), ``base_labels``, ``labels`` (those and the
    rules' own; both distinct, sorted and comma-joined) and ``score``: 0 without
    a label, rising towards 1 with the number and priority of detections.  Words are runs of letters and digits; a null or empty text has
    none and no labels.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.regexp_replace(F.translate(F.coalesce(F.col(text_col), F.lit("")), upper, lower), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    rules = F.array(*(F.struct(*(F.lit(v).alias(f.name) for v, f in zip(rule, RULE))) for rule in signature_rules()))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.concat(F.lit(" "), F.trim(plain), F.lit(" ")).alias("text"))
    words = F.split(F.trim("text"), " ")
    nothing = F.array().cast("array<struct<at:bigint,label:string>>")
    none = F.array().cast("array<struct<first:int,last:int,priority:int,label:string>>")
    hinted = F.lit(False)
    for hint in HINTS:
        hinted = hinted | F.contains("text", F.lit(" " + hint))
    found = rows.select(
        "doc_id",
        F.when(F.col("text") == "  ", 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) - 1).cast("long").alias("n_words"),
        F.when(F.contains("text", F.lit(" license ")), _phrase_starts(words)).otherwise(nothing).alias("base"),
        F.when(hinted, _standing(_detections(F.col("text"), rules))).otherwise(none).alias("found"),
    )
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    weight = F.aggregate("found", F.size("base"), lambda total, x: total + x["priority"])
    return found.select(
        "doc_id", "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.at").alias("first_word"), F.array_max("base.at").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"),
        joined(F.concat("base.label", "found.label")).alias("labels"),
        (1 - 1 / (1 + weight)).cast("double").alias("score"),
    )
