"""Generate small tables of edge-case rows. All data, including the malformed lines, is synthetic.

The data is skewed: one business has a third of the reviews, and duplicates of one review also
make up a third.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import cycle

POSITIVE_WORDS = [
    "fresh",
    "fresh",
    "great",
    "cozy",
    "tender",
    "top-notch",
    "Warm",
    "deal ",
    "sharp",
    "",
]
NEGATIVE_WORDS = [
    "cold",
    "slow",
    "slow",
    "rude",
    "bad",
    "stale",
    "over-cooked",
    "; a note",
    "sharp",
]
STOP_WORDS = ["the", "The", "a", "was", "VERY", "not", "no", "isn't", "and", "our"]

_NOUNS = [
    "soup",
    "waiter",
    "price",
    "patio",
    "coffee",
    "service",
    "food",
    "Café",
    "$4.50",
    "寿司",
]
_FILLERS = [
    "the",
    "was",
    "very",
    "not",
    "not",
    "cannot",
    "never",
    "isn't",
    "NOT",
    "knot",
    "👍",
]
_SEPARATORS = [" "] * 12 + [
    "  ",
    ", ",
    ". ",
    "\n",
    "\t",
    "\r\n",
    "\x0b",
    "\xa0",
    " ",
    "-",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t ",
    "?!",
    "not",
    "not not good",
    ' "a\\b" ',
    "Привет",
    "cold  ",
]
_CATEGORIES = [
    "Thai",
    "Mexican",
    "Latin American",
    "Middle Eastern",
    "Middle_eastern",
    "Pizza",
    "Bars",
    " Bars ",
    "",
    "italian",
    "Éclairs",
    "\tTabbed",
]
_STATES = ["CA", "CA", "CA", "TX", "DC", "ca", " CA", "ON", "", None]
_COORDINATES = [
    (40.0, -75.0),
    (40.0, -75.0),
    (40.04, -75.0),
    (40.0, -75.0),
    (40.05, -75.0),
    (None, 0.0),
    (40.0, -75.0),
    (float("nan"), 0.0),
    (91.0, 0.0),
]
_STARS = [1.0, 1.0, 1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 5.0, 5.0, 0.0, 2.5, 3.5, 10.0, None]
_MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "17",
    "[]",
    '"text"',
    "{}",
    "<p>busy</p>",
    "{'a': 1}",
]
_KEY_ONLY_LINES = [
    '{"review_id": "r1", "business_id": "chain0"}',
    '{"review_id": "new", "business_id": "new"}',
]

# 02:30 on this day does not exist in New York because of the daylight saving transition.
_DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def generate_edge_case_rows(seed=7):
    rng = random.Random(seed)
    businesses = [_generate_business(rng, f"b{i}") for i in range(40)]
    for business, (latitude, longitude) in zip(businesses, cycle(_COORDINATES)):
        business.update(latitude=latitude, longitude=longitude)
    businesses[0].update(state="CA", categories="Restaurants, Thai")
    businesses += [
        {"business_id": f"chain{i}", "categories": f"Link {i}, Link {i + 1}"}
        for i in range(6)
    ]
    reviews = [_generate_review(rng, f"r{i}") for i in range(400)]
    reviews[0].update(
        business_id="b0", stars=1.0, text="cold soup, slow waiter and rude service"
    )
    reviews += rng.sample(reviews, 20) + [reviews[0]] * 200
    rng.shuffle(reviews)
    review_ids = [f"r{rng.randrange(370, 430)}" for _ in range(120)]
    business_ids = [f"b{rng.randrange(1, 50)}" for _ in range(100)]
    return {
        "businesses": businesses,
        "reviews": reviews,
        "review_lines": _generate_raw_line_rows(
            rng, [_generate_review(rng, review_id) for review_id in review_ids]
        ),
        "business_lines": _generate_raw_line_rows(
            rng, [_generate_business(rng, business_id) for business_id in business_ids]
        ),
        "unrated_texts": [
            {
                "text_id": i,
                "business_id": _generate_business_id(rng),
                "text": _generate_review_text(rng, None),
            }
            for i in range(90)
        ],
        "positive_words": POSITIVE_WORDS,
        "negative_words": NEGATIVE_WORDS,
        "stop_words": STOP_WORDS,
    }


def _generate_business(rng, business_id):
    primary_category = rng.choice(
        ["Restaurants"] * 5 + ["Hotel Restaurants", "restaurants", "Grocery"]
    )
    categories = [primary_category, *rng.choices(_CATEGORIES, k=rng.randrange(5))]
    rng.shuffle(categories)
    return {
        "business_id": business_id,
        "business_name": rng.choice(['The "Ladle"', "Back\\slash Café", "Nook", None]),
        "city": rng.choice(["Ashby", "", None]),
        "state": rng.choice(_STATES),
        "stars": rng.choice([2.5, 4.0, None]),
        "is_open": rng.choice([0, 1, None]),
        "attributes": rng.choice(
            [{"price_range": "None"}, {"price_range": "2"}, {}, None]
        ),
        "categories": rng.choice([", ".join(categories)] * 12 + ["", None]),
        "opening_hours": rng.choice([{"monday": "7:30-22:0"}, None]),
    }


def _generate_business_id(rng):
    return rng.choice(
        ["b0"] * 7 + [f"b{rng.randrange(34)}"] * 11 + [None, "B1", "unknown"]
    )


def _generate_review(rng, review_id):
    stars = rng.choice(_STARS)
    month_start = datetime(
        rng.choice([2018, 2020, 2021, 2022]), rng.choice([1, 2, 5, 12]), 1
    )
    review_date = month_start + timedelta(
        hours=36 * rng.randrange(12), seconds=rng.randrange(2)
    )
    return {
        "review_id": review_id,
        "user_id": rng.choice(["u0"] * 3 + [f"u{rng.randrange(30)}"] * 6 + [None, ""]),
        "business_id": _generate_business_id(rng),
        "stars": stars,
        "useful": rng.choice([0, 3, -1, None]),
        "text": _generate_review_text(rng, stars),
        "review_date": rng.choice([review_date] * 18 + [None, _DST_GAP_TIMESTAMP]),
    }


def _generate_review_text(rng, stars):
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_TEXTS)
    sentiment_words = (
        POSITIVE_WORDS if (stars or rng.randrange(6)) >= 3 else NEGATIVE_WORDS
    )
    vocabulary = (
        _NOUNS + _FILLERS + POSITIVE_WORDS + NEGATIVE_WORDS + sentiment_words * 3
    )
    words = rng.choices(vocabulary, k=rng.randrange(1, 25)) + [
        f"rare{rng.randrange(150)}"
    ]
    return "".join(word + rng.choice(_SEPARATORS) for word in words)


def _generate_raw_line_rows(rng, records):
    lines = (
        [_generate_json_line(rng, record) for record in records]
        + _MALFORMED_LINES
        + _KEY_ONLY_LINES
    )
    lines += rng.sample(lines, 8)
    rng.shuffle(lines)
    return [
        {
            "line_id": line_id,
            "file_name": f"day-{line_id % 3}.json",
            "received_at": _DST_GAP_TIMESTAMP
            + timedelta(hours=rng.choice([0, 0.5, 1, 24, 25])),
            "raw_line": line,
        }
        for line_id, line in enumerate(lines)
    ]


def _generate_json_line(rng, record):
    fields = {name: value for name, value in record.items() if rng.random() < 0.9}
    if rng.random() < 0.3:
        invalid_value = rng.choice(
            ["five", "2023-02-30 12:00:00", 4, 4.0, True, [1], {"x": {"y": None}}]
        )
        fields[rng.choice([*record, "Device"])] = invalid_value
    line = json.dumps(fields, default=str, ensure_ascii=rng.random() < 0.5)
    return rng.choice([line] * 20 + [f" {line} ", line[:-9], line + line, line + "]"])
