"""Synthetic test tables with deliberately malformed text and extreme values.

A third of the dwellings are identical, areas are continuous, and ids span the full 64-bit range.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

from dwellfit.plans.shared_sql import COLUMNS

CITY_PREMIUMS = {
    "": 5_000,
    "Aube": 20_000,
    "Aube ": 45_000,
    "aube": 10_000,
    'Le "Port", Nord': 90_000,
    "St. Y`s\\": 60_000,
    "d'Or ${x}": 150_000,
    "Élan": 30_000,
    "E\u0301lan": 70_000,
    "\uff5e": 15_000,
    "\U0001f3e0": 110_000,
    "two\r\nlines_": 0,
}
KINDS = ("Flat", "House", "Villa")
HEADER = ",".join(COLUMNS)
MISSING_VALUES = (None, None, math.nan, math.inf, -math.inf)
START = datetime(2025, 1, 1, tzinfo=UTC)

MALFORMED_LINES = (
    "",
    " ",
    HEADER,
    HEADER + "\n",
    ",".join(f'"{name}"' for name in COLUMNS),
    ",,,,,,,,,",
    ",".join(['""'] * 10),
    "50,1,1,1990,Aube,Flat,No,No,2.5",
    "50,1,1,1990,Aube,Flat,No,No,2.5,1000,",
    "50;1;1;1990;Aube;Flat;No;No;2.5;1000",
    "50,1,1,1990,Aube,Flat,No,No,2.5,1000\n",
    '50,1,1,1990,"Aube,Flat,No,No,2.5,1000',
    '50,1,1,1990,Au"be,Flat,No,No,2.5,1000',
    '50,1,1,1990,"Aube" ,Flat,No,No,2.5,1000',
    '50,1,1,1990,"""",""",""",No,No,2.5,250000',
    '"-0.0","007","1","1990"," Aube ","Flat","No","No","2.50","-1"',
    '"12,5",1,1,1990,Aube,Flat,No,No,2.5,1000',
    "85 m²,1,1,1990,Aube,Flat,No,No,2.5,1000",
    "1e2,1,1,1990,Aube,Flat,No,No,NaN,1000",
    "50.,1,1,1990,Aube,Flat,No,No,.5,1000",
    "50,1.0,+1,1990,Aube,Flat,No,No,2.5,1000",
    "50,\u0661,1,1990,Aube,Flat,No,No,2.5, 1000",
    "50,1,1,1990,Aube,Flat,No,No,2.5," + "9" * 19,
    '50,1,1,1990,"' + 'x"",' * 6000 + '",Flat,No,No,2.5,',
)


def make_dwelling(
    rng: random.Random, cities: tuple[str, ...] = tuple(CITY_PREMIUMS)
) -> dict:
    city, kind = rng.choice(cities), rng.choice(KINDS)
    row = {
        "area": rng.uniform(20, 250),
        "bedrooms": rng.randint(0, 6),
        "bathrooms": rng.randint(1, 3),
        "built": rng.randint(1900, 2024),
        "city": city,
        "kind": kind,
        "garage": rng.choice(("No", "Yes")),
        "garden": rng.choice(("No", "Yes")),
        "distance": (
            rng.choice((0.0, -0.0))
            if rng.random() < 0.05
            else round(rng.uniform(0.1, 30), 1)
        ),
    }
    premium = CITY_PREMIUMS.get(city, 0) * row["area"] / 100 + 40_000 * KINDS.index(
        kind
    )
    price = (
        2_500 * row["area"]
        + 9_000 * row["bedrooms"]
        - 3_000 * row["distance"]
        + premium
        + rng.gauss(0, 20_000)
    )
    row["price"] = (
        rng.choice((0, -1, 3 * round(price))) if rng.random() < 0.01 else round(price)
    )
    for column in row:
        if rng.random() < 0.03:
            row[column] = (
                rng.choice(MISSING_VALUES) if column in ("area", "distance") else None
            )
    return row


def make_dwellings(
    rng: random.Random, count: int, id_column: str, **options
) -> list[dict]:
    repeated_row = make_dwelling(random.Random(1))
    rows = [
        dict(repeated_row) if rng.random() < 1 / 3 else make_dwelling(rng, **options)
        for _ in range(count - 1)
    ]
    rows.append(dict.fromkeys(COLUMNS) | {"price": 123_456})
    ids = [
        -(2**63),
        2**63 - 1,
        -1,
        0,
        *(2**62 + n for n in rng.sample(range(3 * count), count - 4)),
    ]
    rng.shuffle(ids)
    return [{id_column: row_id, **row} for row_id, row in zip(ids, rows)]


def as_line(row: dict) -> str:
    def format_field(value: object) -> str:
        if isinstance(value, str):
            return (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set(',"\n')
                else value
            )
        return "" if value is None or not math.isfinite(value) else str(value)

    return ",".join(format_field(row[column]) for column in COLUMNS)


def random_tree(
    rng: random.Random, depth: int, scale: float, bushiness: float = 0.8
) -> list[dict]:
    """Generate a tree with shuffled node numbers and some degenerate splits that send every row the same way."""
    splits = [
        *(("num__area", rng.uniform(30, 220)) for _ in range(4)),
        *(("num__distance", threshold) for threshold in (0.0, 12.5)),
        ("num__bedrooms", 3.0),
        ("num__built", 1960.5),
        *(
            (f"cat__city_{city}", 0.5)
            for city in (
                "",
                "Aube ",
                "\uff5e",
                "\U0001f3e0",
                "two\r\nlines_",
                "Nowhere",
            )
        ),
        *(("cat__kind_Villa", threshold) for threshold in (0.0, 1.0, -0.5)),
        ("cat__garden_Yes", 0.5),
    ]
    nodes = []

    def grow(levels: int, samples: int) -> int:
        position = len(nodes)
        nodes.append(
            {
                "samples": samples,
                "node_value": rng.gauss(0, scale),
                "squared_error": levels + rng.random(),
            }
        )
        if levels and samples > 1:
            feature, threshold = rng.choice(splits)
            small_size = rng.randint(1, samples // 2)
            children = [
                grow(levels - 1, samples - small_size),
                grow((levels - 1) * (rng.random() < bushiness), small_size),
            ]
            rng.shuffle(children)
            nodes[position] |= {
                "feature": feature,
                "threshold": threshold,
                "missing_left": rng.random() < 0.5,
            }
            nodes[position] |= dict(zip(("left_child", "right_child"), children))
        return position

    grow(depth, 5_000)
    node_ids = [0, *rng.sample(range(1, len(nodes)), len(nodes) - 1)]
    for node_id, node in zip(node_ids, nodes):
        node |= {"node_no": node_id} | {
            side: node_ids[node[side]] for side in node if side.endswith("_child")
        }
    return sorted(nodes, key=lambda node: node["node_no"])


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    listings = make_dwellings(rng, 603, "listing_id")
    listings[10] |= {"kind": "Barn", "price": 222_222}
    listings[11] |= {"city": "Solo", "garage": "yes", "price": 333_333}
    cities_with_unseen = (*CITY_PREMIUMS, "Unheard", "x" * 5_000)
    return {
        "listings": listings,
        "appraisals": make_dwellings(
            rng, 90, "appraisal_id", cities=cities_with_unseen
        ),
        "listings_reload": _make_reloaded_listings(rng, listings),
        "listing_lines": _make_csv_lines(rng),
        "listing_feed": _make_feed_events(rng, listings, cities_with_unseen),
        "valuations": _make_valuations(rng, listings),
        "saved_trees": _trees(rng),
        "price_guide": _make_price_guide(),
    }


def _make_reloaded_listings(rng: random.Random, listings: list[dict]) -> list[dict]:
    rows = [dict(row) for row in listings[5:] + listings[20:25] * 2]
    for row in rng.sample(rows, 60):
        row |= rng.choice(
            ({"price": 1}, {"city": ""}, {"area": None}, {"area": math.nan})
        )
    return [
        row | {"distance": -row["distance"]} if row["distance"] == 0 else row
        for row in rows
    ]


def _make_csv_lines(rng: random.Random) -> list[dict]:
    lines = [*map(as_line, make_dwellings(rng, 400, "id")), *MALFORMED_LINES]
    rng.shuffle(lines)
    file_lines = [(rng.choice(("a.csv", "A.csv", "b/c.csv")), text) for text in lines]
    file_lines += [("empty.csv", HEADER), ("tidy.csv", "50,1,1,1990,7,,No,No,2.5,1000")]
    return [
        {"line_id": 3 * n, "file_name": name, "line_text": text}
        for n, (name, text) in enumerate(file_lines)
    ]


def _make_feed_events(
    rng: random.Random, listings: list[dict], cities: tuple[str, ...]
) -> list[dict]:
    ids = (
        [row["listing_id"] for row in listings[:40]]
        + list(range(100, 140))
        + [listings[0]["listing_id"]] * 40
    )
    events = [
        {
            "event_id": n,
            "listing_id": rng.choice(ids),
            "changed_at": _random_timestamp(rng),
            **make_dwelling(rng, cities),
        }
        for n in range(300)
    ]
    return events + rng.choices(events, k=40)


def _make_valuations(rng: random.Random, listings: list[dict]) -> list[dict]:
    priced = [row for row in listings if row["price"]]
    entries = [(priced[1]["listing_id"], "exact", float(priced[1]["price"]))] * 2
    entries += [
        (priced[2]["listing_id"], "once", 5.0),
        (None, "lost", 1.0),
        (17, "lost", 1.0),
    ]
    for row in rng.choices(listings + priced[:1] * 300, k=500):
        valuer = rng.choice(("desk", "Desk", "flat", "", None))
        estimate = (
            250_000.0
            if valuer == "flat"
            else (row["price"] or 0) + rng.gauss(0, 30_000)
        )
        entries.append(
            (
                row["listing_id"],
                valuer,
                rng.choice(MISSING_VALUES) if rng.random() < 0.05 else estimate,
            )
        )
    return [
        {
            "valuation_id": n,
            "listing_id": listing_id,
            "valuer": valuer,
            "estimate": estimate,
            "made_at": _random_timestamp(rng),
        }
        for n, (listing_id, valuer, estimate) in enumerate(entries)
    ]


def _trees(rng: random.Random) -> list[dict]:
    trees = [
        ("deep", 1.0, random_tree(rng, 11, 1e5, bushiness=0.15)),
        ("Stump", 2.0, random_tree(rng, 0, 1e5)),
    ]
    trees += [
        ("single split", 1.0, random_tree(rng, 1, 1e5)),
        ("sum's", 1.0, random_tree(rng, 0, 1e5)),
    ]
    trees += [
        ("sum's", weight, random_tree(rng, 3, 1e5)) for weight in (0.5, -0.25, 0.0, 0.1)
    ]
    rng.shuffle(trees)
    return [
        {"tree_id": 7 * n, "model_name": m, "weight": w, "nodes": nodes}
        for n, (m, w, nodes) in enumerate(trees)
    ]


def _make_price_guide() -> list[dict]:
    effects = {
        "Intercept": 1_000.0,
        "area": 2_500.0,
        "bedrooms": 9_000.0,
        "bathrooms": 0.0,
        "built": 1.5,
    }
    effects |= {
        "distance": -3_000.0,
        **{f"city_{city}": float(premium) for city, premium in CITY_PREMIUMS.items()},
    }
    effects |= {
        "city_aube": math.nan,
        "city_\uff5e": 1e30,
        "kind_Barn": -5.0,
        "kind_Flat": 0.0,
        "kind_House": 4e4,
    }
    effects |= {
        "garage_No": 1.0,
        "garage_Yes": 2.0,
        "garden_No": 3.0,
        "garden_Yes": 4.0,
        "city_Elsewhere": 9.0,
    }
    return [
        {"term": term, "effect": effect, "unit": "EUR" if effect else None}
        for term, effect in effects.items()
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(
        hours=12 * rng.randrange(8), microseconds=rng.choice((0, -1))
    )
