"""Detection of licence statements by ordered signature rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label and signature of each licence's name, as words in lower case. More
# specific names come first: a name inside an earlier match is not found again.
NAMES = (
    ("agpl-3", "(?:gnu )?affero general public license(?: version)?(?: v)? ?3(?: 0)?|agpl ?v? ?3(?: 0)?"),
    ("agpl", "(?:gnu )?affero general public license|agpl"),
    ("lgpl-2.1", "(?:gnu )?(?:lesser|library) general public license(?: version)?(?: v)? ?2 1|lgpl ?v? ?2 1"),
    ("lgpl-2", "(?:gnu )?(?:lesser|library) general public license(?: version)?(?: v)? ?2(?: 0)?|lgpl ?v? ?2(?: 0)?"),
    ("lgpl-3", "(?:gnu )?lesser general public license(?: version)?(?: v)? ?3(?: 0)?|lgpl ?v? ?3(?: 0)?"),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public license|lgpl"),
    ("gpl-1", "(?:gnu )?general public license(?: version)?(?: v)? ?1(?: 0)?|gpl ?v? ?1(?: 0)?"),
    ("gpl-2", "(?:gnu )?general public license(?: version)?(?: v)? ?2(?: 0)?|gpl ?v? ?2(?: 0)?"),
    ("gpl-3", "(?:gnu )?general public license(?: version)?(?: v)? ?3(?: 0)?|gpl ?v? ?3(?: 0)?"),
    ("gpl", "(?:gnu )?general public license|gnu gpl|gpl"),
    ("gfdl-1.3", "(?:gnu )?free documentation license(?: version)? 1 3|gfdl 1 3"),
    ("gfdl", "(?:gnu )?free documentation license|gfdl"),
    ("apache-1.1", "apache(?: software)? license(?: version)? 1 1|apache 1 1"),
    ("apache-2", "apache(?: software)? license(?: version)? ?2(?: 0)?|apache 2(?: 0)?"),
    ("apache", "apache(?: software)? license"),
    ("mit-0", "mit no attribution(?: license)?|mit 0"),
    ("mit", "(?:the )?mit(?: x11)? license|mit"),
    ("bsd-2-clause", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: license)?"),
    ("bsd-3-clause", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: license)?"),
    ("bsd-4-clause", "(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    ("0bsd", "(?:zero clause bsd|bsd zero clause|0bsd)(?: license)?"),
    ("bsd", "bsd(?: style)? license|bsd"),
    ("mpl-1.1", "mozilla public license(?: version)?(?: v)? ?1 1|mpl ?v? ?1 1"),
    ("mpl-2", "mozilla public license(?: version)?(?: v)? ?2(?: 0)?|mpl ?v? ?2(?: 0)?"),
    ("mpl", "mozilla public license"),
    ("epl-1", "eclipse public license(?: version)?(?: v)? ?1(?: 0)?|epl ?v? ?1(?: 0)?"),
    ("epl-2", "eclipse public license(?: version)?(?: v)? ?2(?: 0)?|epl ?v? ?2(?: 0)?"),
    ("epl", "eclipse public license"),
    ("eupl", "european union public licen[cs]e(?: version)?(?: 1 [12])?|eupl(?: 1 [12])?"),
    ("cddl", "common development and distribution license|cddl(?: 1 [01])?"),
    ("cpl", "common public license(?: version)?(?: 1 0)?"),
    ("isc", "isc license|isc"),
    ("zlib", "zlib(?: libpng)? license|zlib"),
    ("unlicense", "the unlicense|unlicense"),
    ("wtfpl", "do what the fuck you want to public license|wtfpl"),
    ("bsl-1", "boost software license(?: version)?(?: 1 0)?|bsl 1 0"),
    ("artistic-2", "artistic license(?: version)? 2(?: 0)?|artistic 2 0"),
    ("artistic", "artistic license"),
    ("ofl-1.1", "(?:sil )?open font license(?: version)?(?: 1 1)?|ofl 1 1"),
    ("odbl", "open database license|odbl(?: 1 0)?"),
    ("python", "python software foundation license|psf license|psf 2 0"),
    ("ms-pl", "microsoft public license|ms pl"),
    ("ms-rl", "microsoft reciprocal license|ms rl"),
    ("afl-3", "academic free license(?: version)?(?: v)? ?3(?: 0)?|afl 3 0"),
    ("osl-3", "open software license(?: version)?(?: v)? ?3(?: 0)?|osl 3 0"),
    ("ecl-2", "educational community license(?: version)?(?: 2 0)?|ecl 2 0"),
    ("ncsa", "(?:university of illinois )?ncsa(?: open source)? license|ncsa"),
    ("php-3", "php license(?: version)?(?: 3 01?)?|php 3 01?"),
    ("openssl", "openssl license"),
    ("postgresql", "postgresql license"),
    ("lppl", "latex project public license|lppl(?: 1 3[ac]?)?"),
    ("cecill", "cecill(?: free software)? license(?: agreement)?|cecill(?: [bc]| 2 [01])?"),
    ("upl-1", "universal permissive license(?: version)?(?: v)?(?: 1 0)?|upl 1 0"),
    ("zpl-2.1", "zope public license(?: version)?(?: 2 1)?|zpl 2 1"),
    ("qpl-1", "q public license(?: version)?(?: 1 0)?|qpl 1 0"),
    ("sspl-1", "server side public license(?: version)?(?: v)? ?(?:1)?|sspl(?: 1 0)?"),
    ("cc0", "cc0(?: 1 0)?|creative commons zero|cc zero"),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike|cc by nc sa"),
    ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd"),
    ("cc-by-nc", "creative commons attribution non ?commercial|cc by nc"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s|cc by nd"),
    ("cc-by-sa", "creative commons attribution share ?alike|cc by sa"),
    ("cc-by", "creative commons attribution|cc by"),
)
# Whole licence texts and the notices that they ask for, as words in lower case.
# Where a text names other licences, its rule reaches to its end, if that is there.
GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
REDISTRIBUTION = "redistribution and use (?:of this software )?in source and binary forms with or without modification (?:are|is) permitted"
FEE = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
PUBLISHED = "as published by the free software foundation"
TEXTS = (
    ("agpl-3", "gnu affero general public license version 3 19 november 2007(?: .*? follow the gnu agpl see)?"),
    ("lgpl-3", "gnu lesser general public license version 3 29 june 2007(?: .*? choose that version for the library)?"),
    ("lgpl-2.1", "gnu lesser general public license version 2 1 february 1999(?: .*? that s all there is to it)?"),
    ("lgpl-2", "gnu library general public license version 2 june 1991(?: .*? that s all there is to it)?"),
    ("gpl-3", "gnu general public license version 3 29 june 2007(?: .*? why not lgpl html)?"),
    ("gpl-2", "gnu general public license version 2 june 1991(?: .*? public license instead of this license)?"),
    ("gpl-1", "gnu general public license version 1 february 1989(?: .*? that s all there is to it)?"),
    ("gfdl-1.3", "gnu free documentation license version 1 3 3 november 2008(?: .*? to permit their use in free software)?"),
    ("gfdl-1.2", "gnu free documentation license version 1 2 november 2002(?: .*? to permit their use in free software)?"),
    ("apache-2", "apache license version 2 0 january 2004(?: .*? end of terms and conditions(?: (?:appendix how )?to apply the apache license to your work){0,2})?"),
    ("mpl-2", "mozilla public license version 2 0 (?:1 )?definitions(?: .*? defined by the mozilla public license v 2 0)?"),
    ("mpl-1.1", "mozilla public license version 1 1 (?:1 )?definitions(?: .*? exhibit a mozilla public license)?"),
    ("cc0", "cc0 1 0 universal(?: .*? with respect to this cc0 or use of the work)?"),
    ("agpl-3", f"gnu affero general public license {PUBLISHED} (?:either )?version 3"),
    ("lgpl-2.1", f"gnu lesser general public license {PUBLISHED} (?:either )?version 2 1"),
    ("lgpl-2", f"gnu (?:library|lesser) general public license {PUBLISHED} (?:either )?version 2"),
    ("lgpl-3", f"gnu lesser general public license {PUBLISHED} (?:either )?version 3"),
    ("gpl-1", f"gnu general public license {PUBLISHED} (?:either )?version 1"),
    ("gpl-2", f"gnu general public license {PUBLISHED} (?:either )?version 2"),
    ("gpl-3", f"gnu general public license {PUBLISHED} (?:either )?version 3"),
    ("agpl-3", f"version 3 of the gnu affero general public license {PUBLISHED}"),
    ("lgpl-2.1", f"version 2 1 of the gnu lesser general public license {PUBLISHED}"),
    ("lgpl-3", f"version 3 of the gnu lesser general public license {PUBLISHED}"),
    ("gpl-2", f"version 2 of the gnu general public license {PUBLISHED}"),
    ("gpl-3", f"version 3 of the gnu general public license {PUBLISHED}"),
    ("gfdl-1.3", "gnu free documentation license version 1 3 or any later version published"),
    ("gfdl-1.2", "gnu free documentation license version 1 2 or any later version published"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("cddl", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("epl-2", "made available under the terms of the eclipse public license(?: v| version)? 2 0"),
    ("epl-1", "made available under the terms of the eclipse public license(?: v| version)? 1 0"),
    ("mit-0", f"{GRANT} (?:[^ ]+ ){{1,60}}?furnished to do so the software is provided"),
    ("mit", GRANT),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd-4-clause", f"{REDISTRIBUTION} (?:[^ ]+ ){{1,120}}?all advertising materials mentioning features"),
    ("apache-1.1", f"{REDISTRIBUTION} (?:[^ ]+ ){{1,120}}?this product includes software developed by the apache software foundation"),
    ("bsd-3-clause", f"{REDISTRIBUTION} (?:[^ ]+ ){{1,160}}?(?:to )?endorse or promote products"),
    ("bsd-2-clause", REDISTRIBUTION),
    ("isc", f"{FEE} provided that the above copyright notice"),
    ("0bsd", FEE),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document"),
    ("ofl-1.1", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("artistic", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2", "this license establishes the terms under which a given free software package may be copied"),
    ("ms-pl", "this license governs use of the accompanying software if you use the software you accept this license"),
    ("python", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("beerware", "the beer ware license"),
    ("json", "the software shall be used for good not evil"),
    ("epl-2", "the accompanying program is provided under the terms of this eclipse public license"),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike [1-4] [05] (?:international|unported|generic)"),
    ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s [1-4] [05] (?:international|unported|generic)"),
    ("cc-by-nc", "creative commons attribution non ?commercial [1-4] [05] (?:international|unported|generic)"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s [1-4] [05] (?:international|unported|generic)"),
    ("cc-by-sa", "creative commons attribution share ?alike [1-4] [05] (?:international|unported|generic)"),
    ("cc-by", "creative commons attribution [1-4] [05] (?:international|unported|generic)"),
)
# Statements that name no licence of the list, with their certainty.
OTHERS = (
    ("public-domain", "(?:in|into|to) the public domain", 0.8),
    ("all-rights-reserved", "all rights reserved", 0.6),
    ("proprietary", "(?:proprietary and confidential|may not be (?:copied|reproduced|redistributed) without)", 0.6),
)
# What stands around a name, with the certainty of such a statement. Groups repeat
# a limited number of times, as the pattern engine goes one call deeper each time.
LEAD = "(?:(?:the|terms|and|conditions|of|either|both|a|an) ){0,12}"
FORMS = (
    ("spdx license identifier {}", 1.0),
    (f"(?:licen[sc]ed|released|distributed|available|published|provided|shared) under {LEAD}{{}}", 0.95),
    (f"(?:licen[sc]e|licen[sc]ed) (?:is |as )?{LEAD}{{}}", 0.8),
    (f"under {LEAD}{{}}", 0.7),
    ("{} (?:applies|terms|notice|text)", 0.6),
)
# Full names count on their own: they end in this, the others are too short for that.
TITLE_END, TITLE_SCORE = "(?<=licen[cs]e(?: version)?(?: v)?[ 0-9]{0,4})", 0.5
# What may stand between the names of one statement.
BETWEEN_NAMES = (
    "(?: or later| or newer| or any later version| only| licen[cs]es?)?(?: with(?: [^ <{]+){1,4} exception(?: [0-9]+){0,4})?"
    "(?: (?:and|or|with|plus|under|the|terms|of|either|a|an|at|your|option)){0,12} "
)
# Punctuation never occurs in the words, so it marks what was found: <name>, <full name!> and {statement=certainty}.
NAME = "<([^>!]+)!?>"
STEPS = (
    *((f" (?:{regex})(?= )", f" {{{label}=1.0}}") for label, regex in TEXTS),
    *((f" (?:{regex})(?= )", f" {{{label}={score}}}") for label, regex, score in OTHERS),
    *(
        (f" (?:{regex}){end}(?= )", f" <{label}{mark}>")
        for label, regex in NAMES
        for end, mark in ((TITLE_END, "!"), ("", ""))
    ),
    *((f" {form.replace("{}", NAME)}(?= )", f" {{$1={score}}}") for form, score in FORMS),
    # \G goes on from the name before, so a list may have any length.
    (rf"((?:\G(?!^)|\{{[^ }}]+\}}){BETWEEN_NAMES}){NAME}", "$1{$2=0.0}"),
    (" <([^>!]+)!>", f" {{$1={TITLE_SCORE}}}"),
)
# Without one of these words no rule can match.
KEYWORDS = (
    r"(?i)\b(?:licen[sc]|unlicense|spdx|under\b|public domain|rights reserved|proprietary|may not be|permission\b|"
    r"redistribution\b|creative commons|cc0\b|conditions under|good not evil|(?:applies|terms|notice|text)\b)"
)
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def find_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]], into: str = "licenses") -> DataFrame:
    """Add each document's licence statements as a struct column; all rows and columns stay.

    Words are runs of digits, letters (in any case) and characters beyond
    ASCII. ``phrases`` are pairs of words and label that always count. The
    struct holds ``n_words``, ``n_phrases`` (places of phrases), ``first_word``
    and ``last_word`` (smallest and largest start, NULL without any),
    ``phrase_labels``, ``labels`` (the rules' labels too) and ``score``, the
    certainty of the surest statement, 1 for a phrase and 0 without any.

    Rules apply in order to documents with one of their keywords: first the
    wording of licences and their notices, then names in a statement such as
    "licensed under", with all further names of a list, and full names on their
    own. A match hides its words from later rules, so a general name inside a
    more specific statement isn't reported. NULL and empty texts have no words.
    ``into`` replaces a column of that name.
    """
    bare = F.btrim(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), BETWEEN_WORDS, " "))
    n_words = F.when(F.length("_bare") == 0, 0).otherwise(_spaces(F.col("_bare")) + 1).cast("long")

    starts, ends, counts, labels = [], [], [], []
    padded = F.concat(F.lit(" "), F.col("_bare"), F.lit(" "))
    for i, (phrase, label) in enumerate(phrases):
        size = len(phrase.split())
        # Splitting takes out the phrase and the space before it; the spaces on either side count the words.
        parts = F.col(f"_parts.p{i}")
        n = F.coalesce(F.size(parts) - 1, F.lit(0)).cast("long")
        counts.append(F.greatest(n, F.lit(0)))
        starts.append(F.when(n > 0, _spaces(parts[0])))
        ends.append(F.when(n > 0, F.col("_n_words") + 1 - _spaces(F.element_at(parts, -1)) - size))
        labels.append(F.when(n > 0, F.lit(label)))
    split = F.struct(
        *(
            F.when(F.col("_bare").rlike(f"(?i){p}"), F.split(padded, f"(?i) {p}(?= )", -1))
            .otherwise(F.array(F.lit("")))
            .alias(f"p{i}")
            for i, (p, _) in enumerate(phrases)
        )
    )
    none = [F.lit(None).cast("long")] * 2  # least and greatest take two columns or more, and skip NULLs

    # Inside a lambda, so that Spark evaluates the steps one by one: as generated code they exceed a method's size.
    marked = F.transform(
        F.array(F.lower(padded)), lambda text: reduce(lambda t, step: F.regexp_replace(t, *step), STEPS, text)
    )[0]
    ruled = F.when(F.col("_bare").rlike(KEYWORDS), F.regexp_extract_all(marked, F.lit(r"\{([^ }]+)\}"), F.lit(1)))
    ruled = F.coalesce(ruled, F.array().cast("array<string>"))
    columns = [c for c in docs.columns if c != into]
    base = F.array_compact(F.array(*labels))
    surest = F.array_max(F.transform("_ruled", lambda r: F.substring_index(r, "=", -1).cast("double")))
    result = F.struct(
        F.col("_n_words").alias("n_words"),
        sum(counts, F.lit(0).cast("long")).alias("n_phrases"),
        F.least(*starts, *none).alias("first_word"),
        F.greatest(*ends, *none).alias("last_word"),
        F.array_sort(F.array_distinct(base)).alias("phrase_labels"),
        F.array_sort(
            F.array_union(base, F.transform("_ruled", lambda r: F.substring_index(r, "=", 1)))
        ).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(surest, F.lit(0.0))).alias("score"),
    )
    return (
        docs.select(*columns, bare.alias("_bare"))
        .select("*", n_words.alias("_n_words"), split.alias("_parts"), ruled.alias("_ruled"))
        .select(*columns, result.alias(into))
    )
