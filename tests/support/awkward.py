"""Small input tables covering edge cases. All IDs, names and malformed lines are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
LONG_MAX = 2**63 - 1
LONG_MIN = -(2**63)

START = datetime(2024, 3, 5, tzinfo=UTC)
WEEK = timedelta(hours=168)
TICK = timedelta(microseconds=1)


def edge_case_tables():
    rng = random.Random(7)
    return _network(rng) | _link_graph(rng) | _social_graph(rng)


def degenerate_tables():
    """Return non-empty tables with no source vertex, vertex values, valid links or usable training data."""
    return {
        "valued_vertices": [(2, None), (3, None), (4, None)],
        "weighted_edges": [(2, 2, 0), (2, 3, None), (3, 2, -1)],
        "vertex_labels": [(1, "absent")],
        "vertex_messages": [(2, None, START), (9, 5, START)],
        "edge_changes": [(1, 2, 3, None, 1, START), (2, 8, 9, "delete", None, START)],
        "depots": [(2, -1), (9, None)],
        "route_requests": [(1, None, 2, START), (2, 2, 3, START), (3, 9, 9, START)],
        "article_lines": [("a\t",), ("b\tB",), ("c",)],
        "link_lines": [("a\tc",), ("c\tb",), ("",)],
        "article_topics": [("a", "art", True), ("c", "zoo", False)],
        "people": [("p0", None, 40), ("p7", None, 0), (None, None, None)],
        "social_edges": [
            ("p0", "p0", "friend", START),
            ("p0", None, "follow", START),
            (None, None, None, None),
        ],
    }


def _random_timestamp(rng, days):
    return START + timedelta(hours=rng.randrange(24 * days))


def _network(rng):
    ids = [*range(1, 15), -5, 0, 2**40, LONG_MAX, LONG_MIN]
    edges = [
        (rng.choice(ids), rng.choice(ids), rng.choice([0, 1, 1, 2, 3, None]))
        for _ in range(45)
    ]
    edges += [(2, dst, 4) for dst in ids] * 2 + [(src, 2, 3) for src in ids[::2]]
    edges += [(1, 3, 0), (3, 4, 0), (4, 3, 0), (3, 3, 0), (1, 1, 5), (4, 1, 0)]
    edges += [
        (1, 20, INT_MAX),
        (20, 21, INT_MAX),
        (21, 22, -9),
        (20, 22, INT_MAX),
        (23, 1, 1),
        (1, 24, None),
    ]
    edges += [
        (1, 25, 1),
        (1, 26, 1),
        (25, 27, 1),
        (26, 27, 1),
        (27, 28, 1),
        (27, 28, 2),
        (27, 28, 7),
        (27, 28, 9),
    ]
    edges += [
        (30, 31, 2),
        (31, 32, 2),
        (32, 30, 2),
        (40, 41, -3),
        (41, 40, 3),
        (50, 50, -1),
    ]
    vertices = [(vertex, rng.choice([None, -4, 0, 7, 12])) for vertex in ids + ids[:6]]
    vertices += [
        (21, INT_MAX),
        (22, INT_MIN),
        (23, None),
        (30, INT_MIN),
        (31, None),
        (60, INT_MAX),
        (61, None),
    ]

    operations = ["put", "put", "put", "delete", "PUT", "delete ", None]
    changes = [
        (
            change_id,
            *rng.choice(edges[:90])[:2],
            rng.choice(operations),
            rng.choice([0, 2, 9, None]),
            _random_timestamp(rng, 1),
        )
        for change_id in range(40)
    ]
    changes += [
        (50, 32, 30, "put", -5, START),
        (51, 1, 25, "delete", 4, START),
        (52, 1, 25, "put", 0, START - TICK),
        (53, 28, 70, "delete", None, START),
        (54, 28, 70, "put", 1, START),
        (55, 1, 20, "delete", None, START),
        (56, 71, 72, "delete", None, START),
    ]
    endpoints = [*ids, 1, 1, 3, 28, 99, 777, None]
    requests = [
        (
            request_id,
            rng.choice(endpoints),
            rng.choice(endpoints),
            _random_timestamp(rng, 3),
        )
        for request_id in range(120)
    ]
    requests += [
        (200, 777, 777, START),
        (201, 99, 99, START),
        (202, None, None, START),
        (203, 1, 28, START),
    ]
    return {
        "valued_vertices": vertices,
        "weighted_edges": edges,
        "vertex_labels": [
            (1, " 100% A "),
            (2, ""),
            (3, "Zoë, [x]"),
            (4, "same"),
            (5, "same"),
            (888, "unused"),
        ],
        "vertex_messages": [
            (rng.choice(endpoints[:-1]), rng.choice([None, -9, 3, 40]), START)
            for _ in range(30)
        ]
        + [(61, INT_MIN, START), (31, 5, START), (23, None, START)],
        "edge_changes": changes + changes[:8],
        "depots": [(1, 5), (3, None), (4, 0), (7, -1), (30, 3), (99, 10)],
        "route_requests": requests + requests[:20],
    }


def _link_graph(rng):
    # U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
    ids = [
        "",
        " 7",
        "7",
        "007",
        "10",
        "9",
        "é",
        "～",
        "\U0001f600",
        "o'k\\",
        *map(str, range(20, 32)),
    ]
    articles = [
        f"{article}\tTitle {index}"
        for index, article in enumerate([*ids, "m1", "m2", "m3", "x", "y"])
    ]
    articles += [
        "7\tZ\twith a tab",
        "7\tZ\twith a tab",
        "9\t",
        'lone\t"quoted',
        "loop\t",
        "no tab",
        "",
    ]
    links = [f"{rng.choice(ids)}\t{rng.choice(ids)}" for _ in range(50)]
    links += [f"10\t{article}" for article in ids] * 2 + [
        f"{article}\t9" for article in ids[::2]
    ]
    links += [
        f"{mirror}\t{article}" for mirror in ("m1", "m2", "m3") for article in ids[:7]
    ]
    links += [f"m3\t{article}" for article in ids[7:10]]
    links += [
        "20\tx",
        "x\ty",
        "y\tx",
        "loop\tloop",
        "7\t9\textra",
        "7\tgone",
        "7\tgone",
        "gone\t7",
        "9\t7 ",
        "bad",
        "",
    ]
    topics = [
        (article, rng.choice(["art", "it's", "zoo"]), rng.random() < 0.3)
        for article in ids[::2]
    ]
    return {
        "article_lines": [(line,) for line in articles],
        "link_lines": [(line,) for line in links],
        "article_topics": [*topics, ("gone", "ghost", False), ("x", "rare", True)],
    }


def _social_graph(rng):
    ids = ["", "P1", "～", "\U0001f600", *(f"p{index}" for index in range(22))]
    people = [
        (person, rng.choice(["Ann", " Bo", "", "Éa", None]), rng.randint(20, 70))
        for person in ids + ids[:5]
    ]
    people += [
        ("old", None, 999),
        ("minus", "M", -1),
        ("blank", None, None),
        ("p30", "", 30),
        (None, "Nobody", 40),
    ]
    endpoints = [*ids, "old", "minus", "stranger", None]
    edge_types = ["friend", "friend", "follow", "follow", "Friend", "follow ", None]
    edges = [
        (
            rng.choice(endpoints),
            rng.choice(endpoints),
            rng.choice(edge_types),
            _random_timestamp(rng, 110),
        )
        for _ in range(220)
    ]
    edges += [("p1", person, "friend", START) for person in ids[::2]]
    edges += [
        ("p30", "p5", "friend", None),
        ("a", "b", "friend", None),
        ("p2", "p3", "follow", None),
    ]
    edges += [
        ("a", "b", "follow", START),
        ("a", "c", "follow", datetime(1969, 12, 31, 23, tzinfo=UTC)),
    ]
    edges += [
        ("b", "a", "follow", START + delay)
        for delay in (-WEEK, 0 * WEEK, TICK, WEEK, WEEK + TICK)
    ]
    return {"people": people, "social_edges": edges + edges[-12:]}
