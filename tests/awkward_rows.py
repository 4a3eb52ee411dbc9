"""Edge-case test rows for every input format.

All chats, names and corrupt bytes in this file are synthetic test data.
"""

import gzip
import io
import tarfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

NBSP = "\N{NO-BREAK SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
BOLD_A = "\N{MATHEMATICAL BOLD SMALL A}"
BOLD_ONE = "\N{MATHEMATICAL BOLD DIGIT ONE}"
BANNER = '<p align="center">Chat Origin:'
UUID = "0A1B2C3D-0000-4000-8000-00000000ABCD"

EDGE_CASE_TEXTS = [
    None,
    "",
    f" {NBSP}\t\n\x85\N{LINE SEPARATOR}",
    "Dr. Ames met Mrs. Bell.  XDr. No! 2Ms. Yes?\nmr. End",
    f"{BOLD_A}Mr. cut here. (Mr. stays) Mr.! Wait... what?! e.g. this.{NBSP}",
    f"Pay $1,200.50, $ 3.x or 4,,5 and {BOLD_ONE}.{BOLD_ONE} or ٣.٤ $",
    f"cafe{COMBINING_ACUTE}s naïve NAÏVE didn't 🙂🙂 glass bus \x1c\x08 {BOLD_A * 4}",
    "new york city hall, NEW   YORK times; york city. a b c d e f g h",
    "AB123456,AB123456 xAB123456 AB1234567 éCD000001_🙂EF999999",
    "a\\b\rc\x0bd\x0c [x] (y) *^+?|@ \\N \\",
    "<b>roof</b>storm <a\nhref=x>3 < 5 <unclosed <!-- claims --> & Company company",
    "storm damage " * 400 + "x" * 3000,
]


def instant(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_archive(*members):
    """Build a gzipped tar from ``(name, content)`` pairs; ``None`` content creates a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as tar:
        for name, content in members:
            info = tarfile.TarInfo(name)
            info.size = len(content or b"")
            info.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            tar.addfile(info, io.BytesIO(content or b""))
    return buffer.getvalue()


def make_sentence_row(doc_id, text, tags, types, heads, **overrides):
    """Build a well-formed sentence row from space-separated tokens, then apply column overrides."""
    tokens = text.split()
    row = {
        "doc_id": doc_id,
        "sentence_index": 1,
        "sentence_text": text,
        "tokens": tokens,
        "lemmas": [token.removesuffix("s") for token in tokens],
        "pos_tags": ["VBZ" if head == 0 else "NN" for head in heads],
        "ner_tags": tags.split(),
        "doc_offsets": [
            7 + len(" ".join([*tokens[:i], ""])) for i in range(len(tokens))
        ],
        "dep_types": types.split(),
        "dep_tokens": heads,
    }
    return tuple({**row, **overrides}.values())


CHATS = [
    "intro [User( Kim ) ]#   hi?  [Agent (Sam (L2))]# see [1] now [Agent ( Al [x] )]#ok",
    "[Agent (A)] lost [User (B)]# why?\tso\n[Agent (C)]# \\because\r [User ()]# [agent (d)]# e",
    "[Agent (cut off [User  (B)  ]#)]# x [Agent\t(T)]# y [Agent (  )]# z [Agent (A",
    f"[Agent (A)]# {BANNER}  Mobile APP [User (B)]# {BANNER} web</p>",
    f"{BANNER} outside [Agent ({BANNER} name)]# x [Agent (B)]# {BANNER}</p>",
    f"[User (B)]# storm{NBSP}\ndamage, storm [User (B)]# damage storm about damage "
    * 6,
    *(f"[Agent (Sam)]# {text} [User (Kim)]# {text}" for text in EDGE_CASE_TEXTS[1:]),
    "no markers",
    "\\N",
    "",
    None,
]

DATES = [
    "2024-02-29 23:59:59.999999",
    "2024-03-10T02:30:00Z",
    "2024-11-03 01:30:00.5-03:30",
    "1500-01-01 00:00:00+14",
    "2023-02-29 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:60",
    "2024-01-01 00:00:00.1234567",
    "2024-01-01 00:00:00+0530",
    "2024-01-01 00:00:00+25",
    "2024-01-01 00:00:00\\n",
    "0000-01-01 00:00:00",
    "2024-01-01",
    "",
    "\\N",
]

TRANSCRIPT_LINE = (
    f"{UUID}\t2024-01-07 14:40:36+00\tPets\tSam\t[User (Kim)]# New York? Yes.".encode()
)
RAW_LINES = [
    b"\xef\xbb\xbf" + TRANSCRIPT_LINE,
    b"",
    b" \xff ",
    b"\t\t\t\t",
    b"\\N\t\\N\t\t\\\\N\t[User (a)]# \\\\n\\n\\q\\\\\\t\\",
    TRANSCRIPT_LINE,
    TRANSCRIPT_LINE.lower(),
    TRANSCRIPT_LINE + b"\t",
    TRANSCRIPT_LINE[1:],
    TRANSCRIPT_LINE + b" a\xffb \xef\xbf\xbd \xc0\xaf \xed\xa0\x80",
    TRANSCRIPT_LINE + b" \xf4\x90\x80\x80 \xe2\x82\xe2\x82\xac \xf0\x9f",
    *(f"{UUID}\t{date}\td\ta\tc".encode() for date in DATES),
]

ARCHIVES = [
    ("odd name+1%.tsv.tar.gz", make_archive(("odd name+1%.tsv", TRANSCRIPT_LINE))),
    (
        "two é.tsv.tar.gz",
        make_archive(
            ("two é.tsv", b"x"),
            ("./two é.tsv", TRANSCRIPT_LINE + b"\r\n" + TRANSCRIPT_LINE),
        ),
    ),
    (
        "lone.tsv.tar.gz",
        make_archive(("lone.tsv", TRANSCRIPT_LINE + b"\rmore\n\n"), ("lone.tsv", None)),
    ),
    ("all.tsv.tar.gz", make_archive(("all.tsv", b"\n".join(RAW_LINES)))),
    ("nested.tsv.tar.gz", make_archive(("deep/nested.tsv", TRANSCRIPT_LINE))),
    ("empty.tsv.tar.gz", make_archive(("empty.tsv", b""))),
    ("trailer.tsv.tar.gz", make_archive(("trailer.tsv", TRANSCRIPT_LINE))[:-3]),
    (
        "inner.tsv.tar.gz",
        gzip.compress(
            gzip.decompress(make_archive(("inner.tsv", TRANSCRIPT_LINE * 20)))[:1024]
        ),
    ),
    ("plain.tsv.tar.gz", gzip.decompress(make_archive(("plain.tsv", TRANSCRIPT_LINE)))),
    ("text.tsv.tar.gz", gzip.compress(TRANSCRIPT_LINE)),
    ("nothing.tsv.tar.gz", b""),
]

FIELD_LINES = [
    "",
    "a",
    "a\tb",
    "a\tb\t\t",
    "a\tb\tc",
    "a\t\tc",
    "\tb\tc",
    "a\tb\tc\td",
    "a\t  ",
]

_FACT_SENTENCE = (
    "Ann Lee sues Acme",
    "PERSON PERSON O ORGANIZATION",
    "compound nsubj root dobj",
    [2, 3, 0, 3],
)
_SIMILAR_NAME_CHAIN = [
    "abcdef",
    "abcdeg",
    "abcdxg",
    "abcdxgh",
    "zabcdxgh",
    "abcde",
    "bacdef",
    "abcd🙂g",
]
SENTENCES = [
    make_sentence_row("0odd_1", *_FACT_SENTENCE),
    make_sentence_row("0odd_1", *_FACT_SENTENCE),
    make_sentence_row("0odd_1", *_FACT_SENTENCE, ner_tags=["O", "PERSON", "o", "MISC"]),
    make_sentence_row("odd", *_FACT_SENTENCE, dep_types=None, dep_tokens=None),
    make_sentence_row(None, *_FACT_SENTENCE),
    make_sentence_row("odd_2", *_FACT_SENTENCE, sentence_index=None),
    make_sentence_row("odd_3", *_FACT_SENTENCE, sentence_text=None),
    make_sentence_row("odd_4", "", "", "", []),
    make_sentence_row("odd_5", *_FACT_SENTENCE, tokens=None),
    make_sentence_row("odd_6", *_FACT_SENTENCE, dep_types=None),
    make_sentence_row(
        "odd_7", *_FACT_SENTENCE, lemmas=["Company", "company", None, "b2b"]
    ),
    make_sentence_row(
        "odd_8", *_FACT_SENTENCE, tokens=["", "null", 'a "b"\\\t{,}\x0b', None]
    ),
    make_sentence_row(
        "odd_9", *_FACT_SENTENCE, doc_offsets=[2**31 - 1, -(2**31), 0, 1]
    ),
    make_sentence_row("odd_10", *_FACT_SENTENCE, doc_offsets=[7, 11, 15, 3]),
    make_sentence_row("odd_11", *_FACT_SENTENCE, dep_tokens=[2, 1, 0, 3]),
    make_sentence_row("odd_12", *_FACT_SENTENCE, dep_tokens=[0, 3, 0, 3]),
    make_sentence_row("odd_13", *_FACT_SENTENCE, dep_tokens=[-(2**31), 5, 0, None]),
    make_sentence_row("odd_14", *_FACT_SENTENCE, dep_tokens=[-1, 2**31 - 1, 0, 3]),
    make_sentence_row("odd_15", "Solo", "PERSON", "root", [0]),
    make_sentence_row(
        "odd_15", "Root pays fee", "MISC O MISC", "nsubj dobj neg", [0, 1, 1]
    ),
    make_sentence_row(
        "odd_16",
        "Ann Bob not pays tax car fee",
        "PERSON LOCATION O O MISC O DATE",
        "nsubj nsubj neg root dobj compound dobj",
        [4, 4, 4, 0, 4, 5, 4],
    ),
    make_sentence_row(
        "_odd_17",
        " , ".join(_SIMILAR_NAME_CHAIN),
        " O ".join(["MISC"] * len(_SIMILAR_NAME_CHAIN)),
        "root" + " conj" * (2 * len(_SIMILAR_NAME_CHAIN) - 2),
        list(range(2 * len(_SIMILAR_NAME_CHAIN) - 1)),
    ),
]

LIST_FIELDS = [
    "{}",
    "\\N",
    '{a,"b c",NULL,nUlL,"NULL","", d}',
    '{"a\\\\"b","c\\\\\\\\","\\\\d\\n"}',
    "{1,-2147483648,007,NULL}",
    '{"1"}',
    "{2147483648}",
    "{+1}",
    "{1, 2}",
    "{a,}",
    '{"a"b}',
    "{{a}}",
    "{a} ",
    "{a",
    "",
]
SENTENCE_LINES = [
    "  ",
    "log line",
    *(f"odd_{i}\t1\tt\t{field}" + "\t{}" * 6 for i, field in enumerate(LIST_FIELDS)),
    *(
        f"new_{i}\t1\tt" + "\t\\N" * 6 + f"\t{field}"
        for i, field in enumerate(LIST_FIELDS)
    ),
    *(
        f"new\t{index}\t" + "\t{}" * 7
        for index in ["\\N", "", "1.0", "-0", "-0", " 1", "9" * 30]
    ),
]


def _make_line_rows(file_name, lines):
    return [(10**12 + 3 * i, file_name, line) for i, line in enumerate(lines)]


def _make_message_rows():
    noon = instant("2024-01-01 12:00:00")
    parties = ["AGENT", " agent", "visitor", None]
    times = ["12:30:00", "13:00:00.000001", "13:10:00", "14:30:00"]
    rows = [
        (-i, "odd", noon, parties[i % 4], None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    rows += [
        (-100 - i, "odd", instant(f"2024-01-01 {time}"), "User", "Kim", "roof claim?")
        for i, time in enumerate(times)
    ]
    return [
        *rows,
        *rows,
        (-200, "odd", None, "User", "", "?"),
        (-201, None, noon, "User", "", "x"),
    ]


def _transcripts():
    sunday = instant("2024-01-07 23:59:59.999999")
    monday = instant("2024-01-08 00:00:00")
    rows = [(f"odd{i}", sunday, "Pets", "Sam", chat, 2) for i, chat in enumerate(CHATS)]
    return [
        *rows,
        *rows[:2],
        (None, monday, None, None, CHATS[0], 1),
        ("\N{BYTE ORDER MARK}id", instant("1500-06-01 00:00:00.5"), " ", '"', None, -3),
        ("odd\t1_x", instant("2024-11-03 04:00:00"), "", "", CHATS[1], 4),
        ("odd", monday, "Old", "Sam", CHATS[0], 1),
        ("odd", monday, "Pets", None, CHATS[3], 7),
        ("odd", None, "Zoo", "Sam", CHATS[3], 7),
        ("0odd", sunday, "Pets", "Sam", CHATS[0], 1),
        ("0odd", None, None, None, None, 13),
    ]


EDGE_CASE_ROWS = {
    "transcripts": _transcripts(),
    "transcript_lines": _make_line_rows("odd name+1%.tsv", RAW_LINES),
    "transcript_archives": ARCHIVES,
    "chat_messages": _make_message_rows(),
    "faq_lines": _make_line_rows("odd.tsv", FIELD_LINES),
    "adhoc_lines": _make_line_rows(
        "odd.tsv",
        FIELD_LINES
        + [' "odd,\\ \t' + " ".join(text.splitlines()) for text in EDGE_CASE_TEXTS[1:]]
        * 2,
    ),
    "parsed_sentences": SENTENCES,
    "sentence_lines": _make_line_rows("odd.tsv.bz2", SENTENCE_LINES),
    "known_facts": [
        ("works_for", None, "Acme"),
        (None, "", ""),
        ("located_in", "ACME", None),
    ],
    "stopwords": [("Glass",), ("storm ",)],
    "lexicon": [("&", "CC", "also"), ("glass", None, "Glasses"), ("bus", "NNX", None)],
    "gazetteer": [
        ("New York", "LOCATION"),
        ("new york", "CITY"),
        (f" new{NBSP}york  times", "ORGANIZATION"),
        ("York City", "MISC"),
        ("city hall,", "PERSON"),
        ("a b c d e f g", "MISC"),
        ("g h i", "MISC"),
        ("h", None),
        ("3", "O"),
    ],
    "pages": [(-i, "page", text) for i, text in enumerate(EDGE_CASE_TEXTS, 1)],
}


def write_tables(source_dir, target_dir):
    """Copy the tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.table(list(zip(*rows)), schema=table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
