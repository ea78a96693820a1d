"""A small data folder of edge cases. All records, including the malformed ones, are synthetic test data."""

import json
import random
from datetime import UTC, datetime, timedelta

START = datetime(2025, 3, 1, 22, 30, tzinfo=UTC)

EDGE_CASE_TITLES = [
    "",
    " ",
    "Hot",
    " Hot",
    "hot\t\r\n",
    "Hto",
    "H",
    "300",
    "null",
    "Café",
    "Cafe\u0301",
    "CAFÉ",
    "ΟΔΟΣ",
    "\U0001f3ac cut",
    "\uff5e cut",
    'a "b", c\\',
    "two\nlines\r\nthree\r",
    "\\N",
    "#1",
]
PLAIN_TITLES = [
    f"The {word} of {suffix}"
    for word in ("Key", "Keys", "Map", "Oath")
    for suffix in "ABCDEFGH"
]
PLACES = [
    None,
    "",
    "Pier",
    "pier",
    "Pier ",
    "Mill",
    "Park",
    "Gate",
    "Yard",
    "\U0001f309",
    "\uff21",
]
PEOPLE = [None, "", "Ann", "ann", "Bo", "Cy", "Di", "Ed", "Flo", "Gus"]

# Values are raw JSON text to preserve their exact formatting.
EDGE_CASE_VALUES = {
    "_id": [
        '"text-id"',
        '{"$oid": "abc"}',
        '{"$oid": 5}',
        "null",
        "7",
        '{"$oid": "ABCDEF0123456789abcdef01"}',
    ],
    "title": ["null", "300", "1.5", "true", '["a", 1]', '{"z": 1, "a": 2.0}'],
    "plot": ["null", "false", '""', "12"],
    "year": [
        *[
            "null",
            '"1999"',
            "1999.0",
            "1999.9",
            "-0.5",
            "2e3",
            '"2e3"',
            '"+12.5"',
            '" 1999"',
            '"1999\\n"',
        ],
        *[
            '"2012x"',
            '"NaN"',
            '"1d"',
            "true",
            '{"$numberLong": "2001"}',
            "[1999]",
            "2147483647",
            "2147483648",
        ],
        *[
            "2147483647.9",
            "-2147483648.9",
            "-2147483649",
            "9223372036854775807",
            "9223372036854775808",
            "1e19",
        ],
    ],
    "cast": [
        "null",
        "[]",
        '"Ann"',
        '[null, "Bo"]',
        '[1, "Bo"]',
        '["Ann", "Ann", 2]',
        '[["Ann"]]',
        '{"0": "A"}',
    ],
    "directors": ["null", "[]", '"Cy"', '["", " Cy "]', "false"],
    "imdb": [
        "null",
        '"none"',
        '{"rating": "", "votes": 1.5}',
        '{"rating": 7, "votes": 10.0}',
        "[{}]",
        "{}",
    ],
    "tomatoes": [
        '{"critic": null}',
        '{"viewer": {"numReviews": 3, "numreviews": 4}}',
        '{"critic": {}}',
        "1",
    ],
    "numLoc": ["null", "3", "3.0", '"3"', "2.5", '{"numLoc": 1}', "false"],
    "numloc": ["4"],
    "Title": ['"Hot"'],
    "imdb.rating": ["1"],
    "deep": [
        '{"a": [{"b": [[{"c": {"d": {"e": [1, "x", null, {"": {"f": []}}]}}}]]}], "numLoc": 2}'
    ],
}
MALFORMED_DOCS = [
    *[
        "",
        " ",
        "null",
        "[]",
        '[{"title": "Hot"}]',
        '"Hot"',
        '{"title": "Hot"',
        '{"title": "Hot"} x',
    ],
    *[
        '{"title": "Hot"}{}',
        '{"title": "Hot"},1]',
        '{"title": "Hot",}',
        "{'title': 'Hot'}",
        '{"title": NaN}',
    ],
    *[
        '{"title": "Hot", "title": "Hot"}',
        '{"title": "Hot", "a": {"b": 1, "b": 2}}',
        '{"title": "raw\nbreak"}',
    ],
]
UPDATES = [
    *[
        '{"numLoc": 3}',
        '{"numLoc": 3.0}',
        '{"numLoc": 4}',
        '{"numLoc": null}',
        '{"numLoc": "3"}',
        "{}",
    ],
    *[
        '{"numLoc": 3, "rated": "G"}',
        '{"numloc": 3}',
        '{"title": "Hot"}',
        '{"title": null}',
        '{"title": 7}',
    ],
    *[
        '{"imdb.rating": 6.5}',
        '{"imdb.rating": 2, "imdb": {"votes": 1}}',
        '{"imdb": 5}',
        '{"plot.x.y": [1]}',
    ],
    *[
        '{"plot": "new"}',
        '{"a.b.c": 1, "a.b": null, "a-": 2}',
        '{"": 1, "a..b": 2}',
        '{"numLoc": 3',
        "[1]",
        None,
    ],
    '{"huge": -1e400, "note": "to \\"Infinity\\""}',
]
REMOVALS = [
    *[[]] * 6,
    None,
    [None],
    ["imdb"],
    ["imdb.rating", "imdb.rating"],
    ["a.b.c"],
    ["numLoc", "plot.x"],
]


def object_id(number):
    return f"{number * 7919:024x}"


class _DataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability):
        return self.random.random() < probability

    def title(self):
        return (
            "Hot"
            if self.sometimes(0.15)
            else self.pick(EDGE_CASE_TITLES + PLAIN_TITLES)
        )

    def key(self):
        return object_id(0 if self.sometimes(0.35) else self.random.randrange(40))

    def time(self):
        """Return a coarse-grained timestamp near midnight, so that ties and boundary values are common."""
        return START + timedelta(
            days=self.pick([0, 0, 0, 1, 8]),
            minutes=5 * self.random.randrange(40),
            seconds=self.pick([0, 0, 0, 1]),
        )

    def document(self, key, **overrides):
        defaults = {
            "_id": {"$oid": key},
            "title": self.title(),
            "plot": self.pick(["plain", 'with "numLoc": 1, inside', "naïve"]),
            "year": self.random.randrange(2010, 2025),
            "cast": self.random.sample(PEOPLE[1:], 2),
            "directors": [self.pick(PEOPLE)],
            "genres": self.pick([["Drama"], ["Drama", None]]),
            "languages": ["en"],
            "countries": self.pick([["X"], ["X", "X"]]),
            "imdb": {"rating": self.random.randrange(10, 100) / 10, "votes": 5},
        }
        raw = {
            name: json.dumps(value, ensure_ascii=self.sometimes(0.5))
            for name, value in defaults.items()
        } | overrides
        pairs = [
            f'"{name}": {value}' for name, value in raw.items() if value is not None
        ]
        return self.pick(["{%s}", "{%s}", " {\n%s\r\n} "]) % ", ".join(pairs)

    def odd_documents(self):
        variants = [
            {name: value}
            for name, values in EDGE_CASE_VALUES.items()
            for value in (*values, None)
        ]
        return [
            *MALFORMED_DOCS,
            "{}",
            '{"numLoc": 1}',
            *[self.document(self.key(), **fields) for fields in variants],
        ]

    def with_repeats(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def events(self):
        edge_case_docs = self.odd_documents()
        rows = []
        for seq in self.random.sample(range(-50, 5000), 450):
            operation = self.pick(
                ["insert", "replace", "delete", "invalidate", "Update", *["update"] * 7]
            )
            key = self.pick([None, "text-id"]) if self.sometimes(0.05) else self.key()
            baseline_doc = self.document(
                key, title='"Hot"', plot='"plain"', cast='["Ann"]'
            )
            full_document = self.pick(
                [
                    baseline_doc,
                    baseline_doc,
                    self.document(key),
                    self.pick(edge_case_docs),
                    None,
                ]
            )
            if operation not in ("insert", "replace") and self.sometimes(0.9):
                full_document = None
            update = {
                "updated_fields": self.pick(UPDATES[:3] * 3 + UPDATES),
                "removed_fields": self.pick(REMOVALS),
            }
            time = self.time()
            landed_at = time + timedelta(
                seconds=self.pick([-2, 0, 0.25, 60, 60.000001, 200_000])
            )
            rows.append(
                (
                    seq,
                    operation,
                    key,
                    time,
                    landed_at,
                    full_document,
                    None if self.sometimes(0.05) else update,
                )
            )
        return rows

    def insight_payload(self):
        if self.sometimes(0.1):
            return self.pick(
                [
                    *[text.encode() for text in MALFORMED_DOCS],
                    b'{"title": "H\xff", "numLoc": 1}',
                    b"\xc3",
                ]
            )
        counts = [
            "3",
            "3.0",
            "4",
            "3",
            "4",
            "-1.5",
            '"7"',
            '"1e1"',
            '"many"',
            '" 7"',
            "null",
            "true",
            "1e999",
            None,
        ]
        fields = {
            "movie_id": self.pick([json.dumps(self.key())] * 8 + ["5", None]),
            "title": self.pick(
                [json.dumps(self.title())] * 20 + EDGE_CASE_VALUES["title"] + [None]
            ),
            "numLoc": self.pick(counts),
        }
        return (
            "{%s}"
            % ", ".join(f'"{k}": {v}' for k, v in fields.items() if v is not None)
        ).encode()

    def movies(self):
        years = [None, 2000, 2002, 2004, 2**63 - 1, -(2**63)]
        rows = [
            (
                object_id(index % 70),
                title,
                self.pick(PEOPLE),
                self.pick(years),
                self.pick([None, "", "plain"]),
            )
            for index, title in enumerate(
                [None, None, *[self.title() for _ in range(75)]]
            )
        ]
        chain = [
            (object_id(100 + n + step), f"Chain {n}", None, None, None)
            for n in range(25)
            for step in (0, 1)
        ]
        return self.with_repeats(
            [*rows, *chain, (object_id(200), None, None, None, None)]
        )

    def features(self):
        ratings = [None, float("nan"), float("inf"), *[n / 2 for n in range(2, 20)]]
        rows = []
        for title in [None, *EDGE_CASE_TITLES, *PLAIN_TITLES, *PLAIN_TITLES[:8], "Hot"]:
            year = self.pick([None, -5, 1999, 2000, 2011, 2019, 2020, 2024])
            rating = self.pick(ratings)
            details = (
                self.pick([None, "", "G"]),
                year,
                90,
                rating,
                self.pick([None, 1, 2, 2, 50]),
            )
            metrics = (
                2**60 + self.random.randrange(4) * 2**40,
                self.random.randrange(3),
                *[None] * 8,
            )
            for director in self.random.sample(PEOPLE, self.pick([1, 1, 2])):
                for actor in self.random.sample([*PEOPLE, f"Lead of {title}"], 2):
                    for genre in self.random.sample(
                        [None, "Drama", "drama"], self.pick([1, 2])
                    ):
                        rows.append(
                            (
                                title,
                                actor,
                                director,
                                genre,
                                "en",
                                self.pick([None, "X"]),
                                *details,
                                *metrics,
                            )
                        )
        actor_chain = ["Ann", *[f"Relay {n}" for n in range(12)]]
        rows += [
            (f"Leg {n}", actor, *[None] * 19)
            for n in range(12)
            for actor in actor_chain[n : n + 2]
        ]
        return self.with_repeats([*rows, ("Island", "Hermit", *[None] * 19)])

    def csv_records(self):
        valid_fields = [
            "T",
            "A",
            "D",
            "G",
            "L",
            "C",
            "R",
            "1999",
            "90",
            "7.5",
            *[""] * 11,
        ]
        texts = [
            '""',
            '"a,b"',
            '"a""b"',
            '"a\nb"',
            " a ",
            "a\\",
            'a"b',
            '"a"b',
            '"a',
            '"""',
            '""""',
            ' "a"',
            "a\nb",
        ]
        numbers = [
            '""',
            '"12"',
            "+5",
            "-0",
            " 5",
            "5\n",
            "1.0",
            "1e3",
            ".5",
            "5.",
            "NaN",
            "1e999",
            "9" * 19,
            "1d",
        ]
        overrides = [(0, text) for text in (*texts, '"' + 'x""' * 20_000 + '"')] + [
            (20, '"'),
            (20, '"3"'),
        ]
        overrides += [(i, number) for number in numbers for i in (7, 9)]
        variants = [
            ",".join([*valid_fields[:i], value, *valid_fields[i + 1 :]])
            for i, value in overrides
        ]
        valid_row = ",".join(valid_fields)
        return [
            *variants,
            valid_row,
            valid_row,
            valid_row + ",",
            valid_row[:-1],
            "",
            "," * 20,
            "title,cast,director,x",
        ]

    def request_body(self):
        values = [
            self.pick([*PEOPLE, "New"]),
            self.pick([*PEOPLE, "New"]),
            self.pick([*PLACES, "New"]),
        ]
        if self.sometimes(0.15):
            values = self.pick(
                [
                    values[:2],
                    [*values, "x"],
                    [1, *values[1:]],
                    [*values[:2], []],
                    "abc",
                    None,
                ]
            )
        return (
            self.pick(MALFORMED_DOCS)
            if self.sometimes(0.05)
            else json.dumps({"payload": {"row": {"values": values}}})
        )


def make_edge_case_tables(seed=1):
    """Generate the rows for every dataset, keyed by dataset name."""
    gen = _DataGenerator(seed)
    docs = [
        *gen.odd_documents(),
        *[gen.document(object_id(index)) for index in range(20, 150)],
    ]
    gen.random.shuffle(docs)
    events = gen.events()
    relayed = [
        (event[3] + timedelta(seconds=gen.pick([-1, 0, 1])), event[5])
        for event in events[::2]
        if event[5]
    ]
    messages = [*relayed, *[(gen.time(), doc) for doc in gen.odd_documents()]]
    messages += [
        (gen.time(), gen.document(gen.key(), novel='[{"x": 1}, {"x": 2}]', genres="3"))
        for _ in range(3)
    ]
    synced_docs = [
        json.loads(doc)
        for doc in docs
        if any(object_id(index) in doc for index in range(60, 80))
    ]
    location_titles = [
        None,
        "Unknown",
        "Ho",
        "The Kye of A",
        "the Map of",
        "Th Oath of AB",
        "\U0001f3ac\U0001f3ac cut",
    ]
    location_years = [None, 1999, 2001, 2002, 2003, 2050]
    return {
        "movie_docs": [(3 * index - 20, doc) for index, doc in enumerate(docs)],
        "change_events": gen.with_repeats(events),
        "movie_messages": gen.with_repeats(
            [(index, *message) for index, message in enumerate(messages)]
        ),
        "warehouse_movies": [
            *gen.movies(),
            *[
                (
                    doc["_id"]["$oid"],
                    doc["title"],
                    doc["cast"][0],
                    doc["year"],
                    doc["plot"],
                )
                for doc in synced_docs
            ],
        ],
        "film_locations": [
            (
                title,
                gen.pick(location_years),
                gen.pick([*PLACES, f"Set of {title}"]),
                None,
                None,
            )
            for title in [*location_titles, *[gen.title() for _ in range(220)]]
        ],
        "stored_insights": gen.with_repeats(
            [
                (
                    gen.pick([None, *[gen.key()] * 9]),
                    title,
                    gen.pick([None, -1, 1, 2, 3, 2**31 - 1, 2**31]),
                    plot,
                )
                for title in [None, None, *[gen.title() for _ in range(30)]]
                for plot in (None, 'a "quote"\n\u2028')
            ]
        ),
        "insight_messages": gen.with_repeats(
            [(index, gen.time(), gen.insight_payload()) for index in range(300)]
        ),
        "export_records": list(enumerate(gen.csv_records())),
        "movies_full": gen.features(),
        "predict_requests": gen.with_repeats(
            [(index, gen.time(), gen.request_body()) for index in range(120)]
        ),
    }
