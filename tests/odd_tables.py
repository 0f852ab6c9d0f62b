"""Small tables of edge-case rows. All names and corrupted bytes are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
MARK = "\N{BYTE ORDER MARK}"
LONG_NOTE = " ".join(f"word{n % 7} note" for n in range(40))

LABELS = [
    *[
        "asthma",
        "Asthma",
        " asthma\t",
        f"{NO_BREAK}ASTHMA{WIDE_SPACE}",
        "asthmas",
        "astma",
        "azthmo",
    ],
    *[
        "ear &amp; eye",
        "ear & eye",
        "ear-eye",
        "&amp;lt;",
        "a&#9;b",
        "a&#10;#b",
        "a&#13;b",
        "&#1;",
    ],
    *[
        "&nbsp;x",
        "x",
        "xy",
        "y",
        "&#10;&#10;",
        'say "hi"',
        '"',
        "#top",
        "R&D",
        "---",
        "back\\slash",
    ],
    *[
        "café",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "ＣＡＦÉ",
        "𝛽 cell",
        "\N{REPLACEMENT CHARACTER} cell",
        "型",
    ],
    *[
        "type 1",
        "type 2",
        "type1",
        "type 12",
        "typo 1",
        "aaa",
        "aaaa",
        "cell",
        "cell cell cell",
    ],
    *[
        LONG_NOTE,
        LONG_NOTE + "s",
        LONG_NOTE[:31] + LONG_NOTE[32:],
        LONG_NOTE[:64] + "z" + LONG_NOTE[64:],
    ],
    *["severe chronic asthma attack", "severe chronic asthma attacks", "", "  ", None],
]
UNSEEN_LABELS = [
    "astmha",
    "z",
    "zz",
    "xyzw",
    "tpye 1",
    f"so, {LONG_NOTE}; Asthma",
    LONG_NOTE[1:-1],
    "qqqqqqq",
]

URI_PREFIXES = {
    "http://o.example/": "outer",
    "http://o.example/XFAQ_": "xfaq",
    "https://alias.example/xfaq/": "xfaq",
    "http://o.example/XFAQ_M": "mix",
    "http://o.example/BB_": "bb",
    "urn:cc:": "cc",
    "http://é.example/𝛽#": "accent",
    "http://std.example/owl#": "owl",
}
URIS = [
    *[f"http://o.example/XFAQ_{n}" for n in ("01", "02", "M", "M7", "")],
    *[f"http://o.example/BB_{n}" for n in range(9)],
    *[
        "https://alias.example/xfaq/01",
        "urn:cc:a:b",
        "\x1curn:cc:1\x1f",
        "http://é.example/𝛽#ü",
    ],
    *[
        "http://std.example/owl#Thing",
        "http://o.example/",
        "HTTP://O.EXAMPLE/BB_1",
        "XFAQ:01",
        "\x1d",
    ],
    *[f"http://lost.example/t?id={n}" for n in range(7)],
    *["junk", "", " "],
]
DATES = [
    *[
        "2016-07-27 01:02:03",
        "2016-7-2 1:2:3",
        "2016-07-27",
        "2016-07-27 01:02:60",
        "0000-01-01 0:0:0",
    ],
    *[
        "1/2/69 3:04",
        "01/02/68 03:04",
        f"1/2/16 {NO_BREAK}3:04",
        "31/02/16 3:04",
        "29/2/00 0:0",
    ],
    *[
        "1/2/2016 3:04",
        "1/2/16 24:00",
        "2023-02-30",
        "01 May",
        " 5/3/16 9:05 ",
        "",
        None,
    ],
]
AUTHORS = ["Al", "bo", " Al ", "Al;Cy", "Cy; bo;", 'Q "x"', "Öz", ";", "", None]
CATEGORIES = ["disease", "disease", "Disease", " cell ", "", None]
TERMS = [
    *[
        "XFAQ:01",
        "XFAQ:02",
        "xfaq:01",
        "cc:a:b",
        "OWL:Thing",
        "Zed:1",
        "nocolon",
        ":1",
        "BB:",
        "",
    ],
    *[f"BB:{n}" for n in range(30)],
]

TRAIT_COLUMN_MAP = [
    ("trait (as.given)", "PROPERTY_VALUE"),
    ("uri", "SEMANTIC_TAG"),
    ("by", "ANNOTATOR"),
]
SOURCE_CONFIGS = {
    "big": {
        "config_order": 1,
        "date_format": "%d/%m/%y %H:%M",
        "split": True,
        "split_count": 3,
    },
    "whole": {
        "config_order": 2,
        "date_format": "%Y-%m-%d %H:%M:%S",
        "description": 'a: "b" \\c',
    },
    "traits": {
        "config_order": 2,
        "column_map": TRAIT_COLUMN_MAP,
        "object_label_column": "name",
    },
    "no file": {"config_order": 5, "subject_source": "urn:x:", "description": "Off"},
    "header+only": {"config_order": 7, "column_map": []},
    "späte %41": {
        "config_order": 9,
        "split": True,
        "split_count": 0,
        "description": "#1",
    },
    "twin": {
        "config_order": 10,
        "import_url": "https://mirror.example/whole.txt?raw=1",
    },
    "broken": {"config_order": 11, "date_format": ""},
    "twice": {
        "config_order": 12,
        "column_map": [*TRAIT_COLUMN_MAP, ("by", "SEMANTIC_TAG"), (None, None)],
    },
    "last": {
        "config_order": 13,
        "date_format": "%d/%m/%Y %H:%M",
        "split": False,
        "split_count": 4,
    },
}
SOURCE_NAMES = ["big"] * 5 + [
    "whole",
    "whole",
    "no file",
    "späte %41",
    "last",
    "stray",
    "",
]


def _generate_semantic_tag(rng):
    return rng.choice(["|", " | "]).join(
        rng.choices(URIS, k=rng.choice([1, 1, 1, 2, 3]))
    )


def _generate_annotations(rng):
    start = datetime(2023, 3, 31, 23, tzinfo=UTC)
    steps = [
        timedelta(minutes=30),
        timedelta(hours=4),
        timedelta(hours=168),
        timedelta(microseconds=1),
    ]
    rows = []
    for record_id in range(700):
        is_hot_key = rng.random() < 0.35
        is_untagged = rng.random() < 0.25
        offset = sum(
            (step * rng.randrange(3) for step in steps),
            timedelta(days=rng.choice([0, 0, 99])),
        )
        tag = (
            rng.choice([URIS[0]] * 3 + [_generate_semantic_tag(rng)])
            if is_hot_key
            else _generate_semantic_tag(rng)
        )
        rows.append(
            {
                "record_id": record_id * 37 % 701 - 5,
                "source_name": "big" if is_hot_key else rng.choice(SOURCE_NAMES),
                "study": rng.choice(["s1", "s1", " s1", "S1", "s2", "", None]),
                "bioentity": rng.choice(
                    ["b", "b", f"b{rng.randrange(30)}", NO_BREAK, None]
                ),
                "property_type": "disease" if is_hot_key else rng.choice(CATEGORIES),
                "property_value": (
                    "asthma"
                    if is_hot_key
                    else rng.choice(LABELS + UNSEEN_LABELS * 4 * is_untagged)
                ),
                "semantic_tag": (
                    rng.choice([None, "", WIDE_SPACE]) if is_untagged else tag
                ),
                "annotator": rng.choice(AUTHORS),
                "annotation_date": rng.choice(DATES),
                "submitted_at": start + offset,
            }
        )
    rows += rng.choices(rows, k=60) + rows[:1] * 40
    rng.shuffle(rows)
    return rows


def _generate_published_mappings(rng):
    rows = []
    chain_edges = [
        (f"link {n}", f"CH:{n + step}") for n in range(4) for step in (0, 1)
    ] + [("link 0", "XFAQ:03")]
    labels = [label for label in LABELS if label is not None] + ["asthma"] * 20
    for label, term in chain_edges + [
        (rng.choice(labels), rng.choice(TERMS)) for _ in range(220)
    ]:
        source = rng.choice([*SOURCE_NAMES[:-1], "traits"])
        rows.append(
            {
                "source_name": source,
                "set_path": rng.choice(
                    [f"{source}.sssom.tsv", f"{source}/{source}-02.sssom.tsv"]
                ),
                "subject_label": label.replace("&#10;", "\n"),
                "subject_category": rng.choice(CATEGORIES),
                "predicate_id": rng.choice(
                    ["skos:closeMatch"] * 9 + ["skos:exactMatch"]
                ),
                "object_id": term,
                "object_label": rng.choice([None, None, "", "name"]),
                "mapping_justification": rng.choice(
                    ["semapv:ManualMappingCuration"] * 9 + [""]
                ),
                "author_label": rng.choice(AUTHORS),
                "mapping_date": rng.choice(DATES),
            }
        )
    return rows + rng.choices(rows, k=25)


def _chunks(rng):
    value_generators = {
        "PROPERTY_VALUE": lambda: rng.choice(LABELS),
        "trait (as.given)": lambda: rng.choice(LABELS),
        "name": lambda: rng.choice(LABELS[:12]),
        "SEMANTIC_TAG": lambda: _generate_semantic_tag(rng),
        "uri": lambda: _generate_semantic_tag(rng),
        "PROPERTY_TYPE": lambda: rng.choice([*CATEGORIES, '"a, b"']),
        "ANNOTATOR": lambda: rng.choice(AUTHORS),
        "ANNOTATION_DATE": lambda: rng.choice(DATES),
    }

    def generate_file(columns, delimiter="\t", n_chunks=6, preamble=()):
        header = delimiter.join(columns).encode()
        chunks = [*preamble[:-1], b"".join(preamble[-1:]) + header + b"\r"]
        for _ in range(n_chunks):
            chunk = b""
            for _ in range(5):
                line = delimiter.join(
                    value_generators.get(name, str)() or "" for name in columns
                ).encode()
                malformed_lines = [
                    b"",
                    header,
                    b"\xff\xed\xa0" + line,
                    line[:9],
                    line + b"\t,more",
                    MARK.encode() + line,
                ]
                chunk += rng.choice([line] * 12 + malformed_lines) + rng.choice(
                    [b"\n", b"\r\n", b"\r"]
                )
            chunks.append(rng.choice([chunk, chunk.rstrip(b"\r\n")]))
        return chunks

    required_columns = ["PROPERTY_VALUE", "SEMANTIC_TAG"]
    bom = MARK.encode()
    chunks_by_path = {
        "a/big.txt": generate_file(
            [*required_columns, "PROPERTY_TYPE", "ANNOTATION_DATE"],
            n_chunks=30,
            preamble=[bom],
        ),
        "b/big.txt": generate_file(
            ["ANNOTATOR", *reversed(required_columns), "PROPERTY_VALUE"],
            ",",
            preamble=[b"", bom],
        ),
        "a/whole.txt": generate_file(
            [*required_columns, "ANNOTATION_DATE"],
            n_chunks=20,
            preamble=[bom + b"\n", b"\r\n"],
        ),
        "a/traits.txt": generate_file(
            ["uri", "by", "name", "trait (as.given)"], preamble=[bom + b"\n\n"]
        ),
        "a/header+only.txt": generate_file(required_columns, n_chunks=0),
        "a b/späte %41.txt": generate_file(required_columns, ","),
        "a/broken.txt": generate_file(required_columns),
        "b/broken.txt": generate_file(
            ["PROPERTY_VALUE ", "semantic_tag"], preamble=[b"\n", bom]
        ),
        "c/broken.txt": [b""],
        "a/twice.txt": generate_file(["uri", "by", "trait (as.given)"]),
        "last.txt": generate_file(required_columns),
        "a/nobody.txt": generate_file(["x", "y"], ","),
    }
    return [
        {
            "chunk_id": (chunk_index - 2) * 1500 + file_index,
            "file_path": path,
            "content": content,
        }
        for file_index, (path, chunks) in enumerate(chunks_by_path.items())
        for chunk_index, content in reversed(list(enumerate(chunks)))
    ]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    published_mappings = _generate_published_mappings(rng)
    declared_prefixes = [
        ("BB", ""),
        ("BB", "http://first/"),
        ("BB", "http://second/"),
        (None, "x"),
        ("cc", None),
    ]
    curie_map = [
        None,
        *[
            {"prefix": prefix, "expansion": expansion}
            for prefix, expansion in declared_prefixes
        ],
    ]
    published_paths = sorted({row["set_path"] for row in published_mappings})[1:]
    published_paths += [
        "big/sub/x.sssom.tsv",
        "big/x.sssom.tsv.tmp",
        "Whole.sssom.tsv",
        "big/by-hand.sssom.tsv",
    ]
    next_uri_prefixes = {
        **URI_PREFIXES,
        "http://lost.example/t?id=": "found",
        "http://o.example/BB_": "cc",
    }
    del next_uri_prefixes["urn:cc:"]
    return {
        "annotations": _generate_annotations(rng),
        "trait_annotations": [
            {
                "source_name": rng.choice(["traits", "twice"]),
                "reported_trait": rng.choice(LABELS),
                "term_label": rng.choice(
                    ["name", " name", "Name", "a &amp; b", "a|b", "", None]
                ),
                "term_uri": rng.choice([_generate_semantic_tag(rng)] * 9 + [None]),
            }
            for _ in range(150)
        ],
        "source_chunks": _chunks(rng),
        "published_mappings": published_mappings,
        "published_files": [
            {
                "set_path": path,
                "written_at": datetime(2024, 1, 1, tzinfo=UTC),
                "curie_map": rng.choice([curie_map, curie_map, [], None]),
            }
            for path in published_paths
        ],
        "source_configs": [
            {
                "source_name": name,
                "import_url": f"https://files.example/{name}.txt",
                **config,
                "column_map": config.get("column_map")
                and [
                    {"input_name": column, "role_name": role}
                    for column, role in config["column_map"]
                ],
            }
            for name, config in SOURCE_CONFIGS.items()
        ],
        "uri_prefixes": [
            {"uri_prefix": uri_prefix, "prefix": prefix}
            for uri_prefix, prefix in URI_PREFIXES.items()
        ],
        "uri_prefixes_next": [
            {"uri_prefix": uri_prefix, "prefix": prefix}
            for uri_prefix, prefix in next_uri_prefixes.items()
        ],
        "curie_prefixes": [
            {
                "prefix": "xfaq",
                "preferred_prefix": "XFAQ",
                "canonical_uri_prefix": "http://c.example/x/",
            },
            {
                "prefix": "bb",
                "preferred_prefix": "BB",
                "canonical_uri_prefix": "http://c.example/b/",
            },
            {"prefix": "mix", "preferred_prefix": "", "canonical_uri_prefix": None},
            {"prefix": "cc", "preferred_prefix": None, "canonical_uri_prefix": ""},
        ],
    }
