"""A small synthetic test dataset covering the edge cases that the schemas allow."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import action, at, message, make_records


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with nulls, duplicates, a skewed user id, late-arriving rows and boundary values."""
    rng = random.Random(seed)
    users = [-(2**63), -5, 0, 2**63 - 1, *range(2**40, 2**40 + 56)]
    boundaries = [
        "2024-01-15",
        "2024-10-24 23:59:59.999999",
        "2024-10-25",
        "2024-11-01",
        "2025-01-11",
        "2025-01-11 16:00",
    ]

    def random_timestamp() -> datetime:
        start, days = rng.choice(
            [("2024-09-26", 109), ("2024-10-17", 16), ("2025-01-09", 2.8)]
        )
        return at(start) + timedelta(days=rng.uniform(0, days))

    def make_event(time: datetime) -> tuple[int, datetime, dict]:
        delay = rng.choice([0, 0, 0, 0, 1, 30, -60, 900, 50_000, 150_000, 340_000])
        attributes = {
            "gender": rng.choice([0, 1, 1, None]),
            "age": rng.choice([18, 30, 30, -1, None]),
            "os": rng.choice(["Android"] * 4 + ["iOS"] * 3 + ["iOS ", "", None]),
            "source": rng.choice(["ads", "ads", "organic", "Organic", None]),
            "country": rng.choice(["Aland"] * 5 + ["Lúma", "Lúma", "", None]),
            "received_at": time + timedelta(seconds=delay),
        }
        return (1 if rng.random() < 1 / 3 else rng.choice(users)), time, attributes

    def generate_events(count: int) -> list[tuple[int, datetime, dict]]:
        times = [at(boundary) for boundary in boundaries] + [
            random_timestamp() for _ in range(count)
        ]
        empty_days = (date(2024, 11, 10), date(2025, 1, 7))
        return [make_event(time) for time in times if time.date() not in empty_days]

    action_types = ["view"] * 12 + ["like"] * 5 + ["LIKE", "like ", "", None]
    feed = [
        action(
            user,
            time,
            rng.choice(action_types),
            post_id=rng.choice([None, *range(12)]),
            exp_group=rng.choice([user % 3, user % 3, user % 3, 2, None]),
            **attributes,
        )
        for user, time, attributes in generate_events(4000)
    ]
    messages = [
        message(
            user,
            time,
            rng.choice([None, user, 1, 1, 99, rng.choice(users)]),
            **attributes,
        )
        for user, time, attributes in generate_events(1200)
    ]
    for user in range(100, 130):
        time = random_timestamp()
        feed += [
            action(user, time, "like", source=None),
            action(user, time + timedelta(days=user % 9), source="b"),
        ]
        messages += [
            message(user + 10, time, user, source="a"),
            message(user, time, None, source="é"),
        ][: user % 3]
    bodies = [
        "#tag",
        "a\t#TAG #tag",
        "#tag!",
        "#tagx tag",
        "x\n#ЁЖ",
        "#ёж\r\n#Tag",
        "a #tag",
        "",
        None,
    ]
    posts = make_records(
        "posts",
        *[
            (
                post,
                rng.choice([None, *users[:9]]),
                random_timestamp(),
                rng.choice(bodies),
            )
            for post in range(-150, 12)
        ],
    )
    # Deliberately malformed export lines.
    valid_fields = [
        "5",
        "7",
        "view",
        "2024-10-01 10:00:00",
        "1",
        "30",
        "iOS",
        "",
        r"\N",
        "2",
    ]
    edge_dates = [
        "2023-02-29",
        "2024-02-29",
        "0000-01-01",
        "0001-01-02",
        "1582-10-10",
        "2024-10-1",
        "2024-03-10",
    ]
    edge_timestamps = [f"{edge_date} 02:30:00" for edge_date in edge_dates]
    edge_timestamps += [
        "2024-10-01 24:00:00",
        "2024-10-01 10:00:60",
        "2024-10-01T10:00:00",
    ]
    field_overrides = {
        0: [r"\N", "9223372036854775808", "-9223372036854775808", "+5", "5\n"],
        1: [r"\N", "1.0", "\u0663", "0" * 30 + "7"],
        2: ["View", r"\N"],
        3: [r"\N", *edge_timestamps],
        4: ["", "-"],
        5: ["2147483648", " 30"],
        9: ["2\t3", "-0"],
    }
    lines = [None, "", "\t" * 9, "\t".join(valid_fields)]
    lines += [
        "\t".join([*valid_fields[:i], text, *valid_fields[i + 1 :]])
        for i, texts in field_overrides.items()
        for text in texts
    ]
    exports = make_records(
        "exports",
        *[
            (file, line_no, line)
            for file in (1, 2, 1)
            for line_no, line in enumerate(lines, start=1)
        ],
    )
    to_date = date.fromisoformat
    experiments = make_records(
        "experiments",
        (1, "plain", to_date("2024-10-18"), to_date("2024-10-31"), 1, 2),
        (2, "overlapping", to_date("2024-10-25"), to_date("2024-11-20"), 2, 0),
        (3, "one group twice", to_date("2024-10-18"), to_date("2024-10-24"), 1, 1),
        (4, "empty arm", to_date("2024-10-18"), to_date("2024-10-24"), 7, 1),
        (5, "reversed", to_date("2024-10-24"), to_date("2024-10-18"), 1, 2),
        (6, None, to_date("2025-01-09"), to_date("9999-12-31"), 0, 1),
        (7, "one quiet day", to_date("2024-12-03"), to_date("2024-12-03"), 0, 2),
    )
    campaigns = make_records(
        "campaigns",
        (1, "plain", "#Tag", to_date("2024-10-22"), to_date("2024-10-26")),
        (2, "overlapping", "#Ёж", to_date("2024-10-20"), to_date("2024-11-12")),
        (3, "reversed", "#tag", to_date("2024-10-26"), to_date("2024-10-20")),
        (4, None, "#unused", to_date("2025-03-01"), to_date("2025-03-01")),
        (5, "long", "#tag", to_date("2025-01-10"), to_date("2030-01-01")),
    )
    load_dates = [
        "2024-07-01",
        "2024-07-02",
        "2024-07-02",
        "2025-01-03",
        "2025-01-05",
        "2025-01-07",
        "2025-02-01",
    ]
    metrics = make_records(
        "metrics",
        *[
            (to_date(load_date), dimension, value, 1, 2, 3, 4, 5, 6)
            for load_date in load_dates
            for dimension, value in (
                ("os", "iOS"),
                ("os", None),
                ("os", ""),
                ("gender", None),
                ("OS", "x"),
            )
        ],
        (to_date("2024-06-01"), "other", None, 0, 0, 0, 0, 0, 0),
    )
    return {
        "feed": feed + rng.sample(feed, 80),
        "messages": messages + rng.sample(messages, 30),
        "posts": posts + posts[-20:],
        "exports": exports,
        "experiments": experiments,
        "campaigns": campaigns,
        "metrics": metrics,
    }
