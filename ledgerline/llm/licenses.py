"""Licence notices in text, found by ordered signature rules.

A text is first reduced to lower-case words with single spaces. Each rule whose
own keyword is present there is tried; a rule cannot match without its keyword.
Every match is an interval of the text. One that lies within a match of a more
specific rule is dropped, so "MIT no attribution license" is not also a notice of
any other MIT licence, while notices that merely overlap both count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

# Phrases that always count as a notice, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The plain General Public License, not one of its relatives.
_PLAIN = "(?<!affero )(?<!lesser )(?<!library )"

# Licences by label: a keyword that every notice of it holds (with spaces if it is also part of common words), its names as a regular expression over
# words, its SPDX identifiers as words, and the words of its usual address.
LICENSES = [
    ("agpl-1", "affero", "affero general public licen[sc]e(?: version)? v?1(?: 0)?", "agpl 1 0", "affero org oagpl"),
    ("agpl-3", "affero", "(?:gnu )?affero general public licen[sc]e(?: version)?(?: v?3(?: 0)?)?", "agpl 3 0", "gnu org licenses agpl 3 0"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public licen[sc]e(?: version)? v?2 1", "lgpl 2 1", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-2", "general public", "(?:gnu )?(?:library general public licen[sc]e(?: version)?(?: v?2(?: 0)?)?|lesser general public licen[sc]e(?: version)? v?2(?: 0)?)", "lgpl 2 0", "gnu org licenses old licenses lgpl 2 0"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public licen[sc]e(?: version)? v?3(?: 0)?", "lgpl 3 0", "gnu org licenses lgpl 3 0"),
    ("gpl-1", "general public", f"(?:gnu )?{_PLAIN}general public licen[sc]e(?: version)? v?1(?: 0)?", "gpl 1 0", "gnu org licenses old licenses gpl 1 0"),
    ("gpl-2", "general public", f"(?:gnu )?{_PLAIN}general public licen[sc]e(?: version)? v?2(?: 0)?", "gpl 2 0", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "general public", f"(?:gnu )?{_PLAIN}general public licen[sc]e(?: version)? v?3(?: 0)?", "gpl 3 0", "gnu org licenses gpl 3 0"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[sc]e(?: version 1 [123])?", "gfdl 1 [123]", "gnu org licenses fdl"),
    ("apache-2", "apache", "apache(?: software)? licen[sc]e(?: version)? v?2(?: 0)?", "apache 2 0", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache(?: software)? licen[sc]e(?: version)? v?1 1", "apache 1 1", "apache org licenses license 1 1"),
    ("apache-1", "apache", "apache(?: software)? licen[sc]e(?: version)? v?1(?: 0)?", "apache 1 0", "apache org licenses license 1 0"),
    ("mit-0", "mit no attribution", "mit no attribution(?: licen[sc]e)?", "mit 0", "opensource org licenses mit 0"),
    ("mit", " mit licen", "mit licen[sc]e", "mit", "opensource org licenses mit"),
    ("bsd-4", "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: licen[sc]e)?", "bsd 4 clause", "directory fsf org wiki license bsd 4clause"),
    ("bsd-3", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)(?: licen[sc]e)?", "bsd 3 clause", "opensource org licenses bsd 3 clause"),
    ("bsd-2", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?", "bsd 2 clause", "opensource org licenses bsd 2 clause"),
    ("bsd-0", "bsd", "(?:zero|0) clause bsd(?: licen[sc]e)?", "0bsd", "opensource org licenses 0bsd"),
    ("isc", " isc ", "isc licen[sc]e", "isc", "opensource org licenses isc"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e(?: version)? v?1 1", "mpl 1 1", "mozilla org mpl 1 1"),
    ("mpl-1", "mozilla", "mozilla public licen[sc]e(?: version)? v?1(?: 0)?", "mpl 1 0", "mozilla org mpl 1 0"),
    ("mpl-2", "mozilla", "mozilla public licen[sc]e(?: version)?(?: v?2(?: 0)?)?", "mpl 2 0", "mozilla org mpl 2 0"),
    ("epl-1", "eclipse", "eclipse public licen[sc]e(?: version)?(?: v)? ?1(?: 0)?", "epl 1 0", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse public licen[sc]e(?: version)?(?:(?: v)? ?2(?: 0)?)?", "epl 2 0", "eclipse org legal epl 2 0"),
    ("edl-1", "eclipse", "eclipse distribution licen[sc]e(?: version)?(?:(?: v)? ?1(?: 0)?)?", "edl 1 0", "eclipse org org documents edl v10"),
    ("eupl", "european union", "european union public licen[sc]e(?: v?1 [012])?", "eupl 1 [012]", "joinup ec europa eu software page eupl"),
    ("cddl", "common development", "common development and distribution licen[sc]e(?: version)?(?: 1 [01])?", "cddl 1 [01]", "opensource org licenses cddl1"),
    ("cpl", "common public", "common public licen[sc]e(?: version)?(?: v?1(?: 0)?)?", "cpl 1 0", "opensource org licenses cpl1"),
    ("ipl", "ibm public", "ibm public licen[sc]e(?: version)?(?: v?1(?: 0)?)?", "ipl 1 0", "opensource org licenses ibmpl"),
    ("artistic-1", "artistic", "artistic licen[sc]e(?: version)? v?1(?: 0)?", "artistic 1 0", "opensource org licenses artistic license 1 0"),
    ("artistic-2", "artistic", "artistic licen[sc]e(?: version)?(?: v?2(?: 0)?)?", "artistic 2 0", "opensource org licenses artistic license 2 0"),
    ("bsl-1", "boost", "boost software licen[sc]e(?: version)?(?: v?1(?: 0)?)?", "bsl 1 0", "boost org license 1 0"),
    ("busl", "business source", "business source licen[sc]e(?: version)?(?: v?1 1)?", "busl 1 1", "mariadb com bsl11"),
    ("sspl", "server side", "server side public licen[sc]e(?: version)?(?: v?1(?: 0)?)?", "sspl 1 0", "mongodb com licensing server side public license"),
    ("elastic", "elastic", "elastic licen[sc]e(?: version)?(?: v?2(?: 0)?)?", "elastic 2 0", "elastic co licensing elastic license"),
    ("unlicense", "unlicense", "(?:the )?unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "want to public", "do what the f[a-z]+ you want to public licen[sc]e", "wtfpl", "wtfpl net"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", "zlib", "opensource org licenses zlib"),
    ("libpng", "libpng", "libpng licen[sc]e", "libpng(?: 2 0)?", "libpng org pub png src libpng license"),
    ("openssl", "openssl", "openssl licen[sc]e", "openssl", "openssl org source license"),
    ("postgresql", "postgresql", "postgresql licen[sc]e", "postgresql", "postgresql org about licence"),
    ("python", "licen", "(?:python software foundation|psf) licen[sc]e(?: version)?(?: 2)?", "(?:psf|python) 2 0", "docs python org [0-9]+ license"),
    ("php", " php ", "php licen[sc]e(?: version)?(?: v?3 0[01]?)?", "php 3 01?", "php net license 3 01"),
    ("ruby", " ruby ", "ruby licen[sc]e", "ruby", "ruby lang org en about license"),
    ("ofl", "open font", "(?:sil )?open font licen[sc]e(?: version)?(?: v?1 [01])?", "ofl 1 [01]", "scripts sil org ofl"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[sc]e", "ncsa", "opensource org licenses ncsa"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", "ms pl", "opensource org licenses ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", "ms rl", "opensource org licenses ms rl"),
    ("odbl", "open database", "open database licen[sc]e(?: v?1(?: 0)?)?", "odbl 1 0", "opendatacommons org licenses odbl"),
    ("odc-by", "open data", "open data commons attribution licen[sc]e", "odc by 1 0", "opendatacommons org licenses by"),
    ("pddl", "dedication", "public domain dedication and licen[sc]e", "pddl 1 0", "opendatacommons org licenses pddl"),
    ("ogl", "open government", "open government licen[sc]e(?: v?[123](?: 0)?)?", "ogl uk [123] 0", "nationalarchives gov uk doc open government licence"),
    ("upl", "universal permissive", "universal permissive licen[sc]e(?: version)?(?: v?1(?: 0)?)?", "upl 1 0", "opensource org licenses upl"),
    ("osl-3", "open software", "open software licen[sc]e(?: version)?(?: v?3(?: 0)?)?", "osl 3 0", "opensource org licenses osl 3 0"),
    ("afl-3", "academic free", "academic free licen[sc]e(?: version)?(?: v?3(?: 0)?)?", "afl 3 0", "opensource org licenses afl 3 0"),
    ("mulan-2", "mulan", "mulan (?:psl|permissive software licen[sc]e)(?: v?2)?", "mulanpsl 2 0", "license coscl org cn mulanpsl2"),
    ("cecill", "cecill", "cecill(?: [bc])?(?: free software)?(?: licen[sc]e)?", "cecill(?: [bc]| 2 1)?", "cecill info licences"),
    ("vim", " vim ", "vim licen[sc]e", "vim", "vimdoc sourceforge net htmldoc uganda"),
    ("openrail", "rail", "(?:creativeml |bigscience )?open ?rail(?: [+ ]?[dams]+)?(?: licen[sc]e)?", "openrail", "huggingface co spaces bigscience license"),
]

# Creative Commons licences: the elements of each in a tag, and their names in words.
CREATIVE_COMMONS = {
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
    "by-nc": "attribution non ?commercial",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by": "attribution",
}

# Licence texts known by their first words, as many never give their name.
TEXTS = [
    ("mit", "hereby granted", "permission is hereby granted free of charge"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "source and binary", "redistribution and use in source and binary forms"),
    ("zlib", "any purpose", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("unlicense", "unencumbered", "this is free and unencumbered software"),
    ("wtfpl", "just do what", "you just do what the f[a-z]+ you want to"),
]

# Notices that name no particular licence, tried last.
GENERAL = [
    ("cc0", "commons zero", "creative commons zero(?: 1 0)?(?: universal)?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e"),
    ("creative-commons", "creative", "creative ?commons(?: licen[sc]e)?"),
    ("public-domain", "domain", "(?:released|dedicated|placed|is|in) (?:in|to|into|the)?(?: the)? ?public domain"),
    ("proprietary", "confidential", "proprietary and confidential"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
]


def signature_rules() -> list[tuple[str, str, str, float]]:
    """(label, keyword, regular expression, certainty) of every rule, in the order they are tried.

    Each licence has a rule for its SPDX tag, its address, a notice that grants
    it, and its bare name. Tags and addresses of all licences come before
    grants, and grants before names. A name followed by another version than the
    licence's own is left to the rule of its family, which takes every version.
    """
    commons = [
        (f"cc-{tag}", "creative", f"creative ?commons {name}(?: (?:[1-4] [05]|international|unported|generic))*(?: licen[sc]e)?",
         f"cc {tag.replace('-', ' ')} [1-4] [05]", f"creativecommons org licenses {tag.replace('-', ' ')}(?! (?:sa|nc|nd))")
        for tag, name in CREATIVE_COMMONS.items()
    ]
    versioned = [(label, keyword, name, tag, address) for label, keyword, name, tag, address in LICENSES if "(?: version)?" in name]
    own = {name: f"(?:{name})(?!(?: version)? v?[0-9]{{1,2}} )" for _, _, name, _, _ in versioned}
    known = [(label, keyword, own.get(name, name), tag, address) for label, keyword, name, tag, address in LICENSES + commons]
    # A family goes by its licences' label without the number.
    families = {
        (re.sub(r"-[0-9.]+$", "", label), keyword, name.split("(?: version)?")[0].replace("(?:library general", "(?:library|lesser) general")
         + "(?:(?: version)? v?[0-9]{1,2}(?: [0-9]{1,2})?)?"): None
        for label, keyword, name, _, _ in versioned
    }
    granted = "(?:licensed|released|distributed|available|published|provided|covered|shared) (?:under|by|with)(?: the)?(?: terms of)?(?: the)? "
    return [
        *((label, "spdx", f"spdx license identifier {tag}(?: only| or later)?", 1.0) for label, _, _, tag, _ in known),
        *((label, " ".join(address.split()[:2]), address, 0.95) for label, _, _, _, address in known),
        *((label, keyword, granted + name, 0.9) for label, keyword, name, _, _ in known),
        *((label, keyword, name, 0.7) for label, keyword, name, _, _ in known),
        *((f"cc-{tag}", "cc by", f"cc {tag.replace('-', ' ')}(?: [1-4] [05])?", 0.7) for tag in CREATIVE_COMMONS),
        *((label, keyword, words, 0.8) for label, keyword, words in TEXTS),
        *((label, keyword, name, 0.4) for label, keyword, name in [*families, *GENERAL]),
    ]


def any_keyword() -> str:
    """Regular expression that finds a keyword of any rule in a text's words, in one pass.

    Keywords start a word, except in names such as "freebsd" and "openrail".
    """
    return f" (?:free|open)?(?:{'|'.join(sorted({rule[1].strip() for rule in signature_rules()}))})"


# Words are runs of ASCII letters and digits and of all other characters beyond ASCII. The characters
# between them are listed one by one: Java looks listed characters up in a table, which is several
# times faster than testing ranges.
_BETWEEN = "".join(f"\\x{i:02X}" for i in range(128) if not chr(i).isalnum())
_WORD = f"[^{_BETWEEN}]+"
_GAP = f"[{_BETWEEN}]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _places(phrase: str, label: str) -> str:
    """How often a phrase's words stand in a row in ``words``, and the first and last word they start at."""
    gaps = "length({0}) - length(replace({0}, ' ', ''))"
    before = gaps.format(f"substring_index(words, ' {phrase} ', 1)")
    after = gaps.format(f"substring_index(words, ' {phrase} ', -1)")
    return (
        f"if(contains(words, ' {phrase} '), named_struct('label', '{label}', 'places', CAST(regexp_count(words, '(?<= ){phrase}(?= )') AS long), "
        f"'first_word', CAST({before} AS long), 'last_word', n_words - {len(phrase.split())} - ({after})), NULL)"
    )


def scanned(docs: DataFrame) -> DataFrame:
    """``docs`` with its licence notices; ``docs`` needs ``text``.

    ``n_words`` counts the text's words. ``phrases`` is an array of (label,
    places, first_word, last_word) for the phrases in ``PHRASES`` whose words
    stand in a row somewhere; words count from 0. ``notices`` is an array of
    (label, places, certainty), one for each signature rule with a match that is
    not inside one of an earlier rule. Null
    and empty texts have no words, phrases or notices, and repeated rows get
    equal results. The results replace columns of those names.

    Everything is a row-wise expression, so documents are neither shuffled nor
    gathered, and a long text costs time in proportion to its length.
    """
    docs = docs.drop("n_words", "phrases", "notices")
    # The columns go along in a struct, so none can clash with those needed here.
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    text = F.coalesce(F.col("text"), F.lit(""))
    # Each word in lower case between single spaces.
    words = F.translate(F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), _GAP, " "), _UPPER, _UPPER.lower())
    return (
        rows.withColumn("n_words", F.regexp_count(text, F.lit(_WORD)).cast("long"))
        .withColumn("words", words)
        .select(
            "document.*", "n_words",
            F.expr(f"filter(array({', '.join(_places(*phrase) for phrase in PHRASES.items())}), p -> p.places > 0)").alias("phrases"),
            F.expr(_notices()).alias("notices"),
        )
    )


# Matches whose places are added up at a time.
_STEP = 256


def _notices() -> str:
    """SQL for the notices in ``words``: matches of all rules, without those inside a match of an earlier rule."""
    signatures = signature_rules()
    rules = "array(" + ", ".join(
        f"named_struct('no', {no}, 'label', '{label}', 'keyword', '{keyword}', 'pattern', '(?<= )(?:{pattern})(?= )', 'certainty', {certainty}D)"
        for no, (label, keyword, pattern, certainty) in enumerate(signatures)
    ) + ")"
    # Many rules share a keyword, so each keyword is sought once.
    keywords = ", ".join(f"'{keyword}'" for keyword in sorted({rule[1] for rule in signatures}))
    # The text before a rule's matches and the matches give their places, added up in two steps: adding to an array
    # copies it, so no array that grows match by match may be long. The end is negative, so that of matches with the
    # same start the longest is sorted first.
    placed = f"""aggregate(slice(lengths, i, {_STEP}),
        named_struct('at', done.at, 'found', CAST(array() AS array<struct<start: int, back: int, no: int>>)),
        (part, m) -> named_struct('at', part.at + m.gap + m.match, 'found', array_append(part.found, named_struct(
            'start', part.at + m.gap, 'back', -(part.at + m.gap + m.match), 'no', r.no))))"""
    lengths = """filter(zip_with(regexp_extract_all(words, r.pattern, 0), split(words, r.pattern),
        (match, gap) -> named_struct('match', length(match), 'gap', length(gap))), m -> m.match IS NOT NULL)"""
    intervals = f"""flatten(transform(array({lengths}), lengths -> flatten(aggregate(sequence(1, size(lengths), {_STEP}),
        named_struct('at', 0, 'found', CAST(array() AS array<array<struct<start: int, back: int, no: int>>>)),
        (done, i) -> transform(array({placed}), part -> named_struct('at', part.at, 'found', array_append(done.found, part.found)))[0],
        done -> done.found))))"""
    matches = f"""flatten(flatten(transform(array(filter(array({keywords}), k -> contains(words, k))), held -> transform(
        filter({rules}, r -> array_contains(held, r.keyword) AND words RLIKE r.pattern), r -> {intervals}))))"""
    # In order of their starts, a match can only lie within one that came before and is still open.
    kept = f"""aggregate(sort_array({matches}),
        named_struct('open', CAST(array() AS array<struct<back: int, no: int>>), 'kept', CAST(array() AS array<struct<no: int, places: int>>)),
        (done, m) -> named_struct(
            'open', array_append(filter(done.open, o -> -o.back > m.start), named_struct('back', m.back, 'no', m.no)),
            'kept', CASE WHEN exists(done.open, o -> o.back <= m.back AND o.no < m.no) THEN done.kept
                WHEN exists(done.kept, k -> k.no = m.no)
                THEN transform(done.kept, k -> named_struct('no', k.no, 'places', k.places + if(k.no = m.no, 1, 0)))
                ELSE array_append(done.kept, named_struct('no', m.no, 'places', 1)) END),
        done -> transform(sort_array(done.kept), k -> named_struct(
            'label', {rules}[k.no].label, 'places', k.places, 'certainty', {rules}[k.no].certainty)))"""
    return f"if(NOT words RLIKE '{any_keyword()}', array(), {kept})"


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document; certainty 1 for a phrase."""
    return scanned(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_words",
        F.expr("aggregate(phrases, 0L, (n, p) -> n + p.places)").alias("n_base"),
        F.expr("array_min(phrases.first_word)").alias("first_word"),
        F.expr("array_max(phrases.last_word)").alias("last_word"),
        F.expr("array_join(array_sort(array_distinct(phrases.label)), ',')").alias("base_labels"),
        F.expr("array_join(array_sort(array_union(phrases.label, notices.label)), ',')").alias("labels"),
        F.expr("if(size(phrases) > 0, 1D, coalesce(array_max(notices.certainty), 0D))").alias("score"),
    )
