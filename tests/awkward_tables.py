"""Small edge-case tables: ties, duplicates, NaN, unusual strings and timestamps in a daylight saving gap.

All values, including the malformed ones, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import month_end

LABEL_STRINGS = [
    *(
        "a",
        "A",
        "a ",
        "",
        "-",
        "N/A",
        "No Product",
        "No Supplier",
        "a/b",
        "a.b",
        "007",
        "7",
    ),
    *(
        'say "hi", twice',
        "back\\slash\\",
        "two\r\nlines",
        "　Crème 5½\xa0",
        "～",
        "\U0001f600",
        "\U00010400",
    ),
]
NUMBER_STRINGS = [
    *(
        "12",
        "12.0",
        " 12\t",
        "\xa012 ",
        "+7",
        ".5",
        "8.",
        "1e2",
        "2.5E-1",
        "-3",
        "-0",
        "0",
        "5000",
    ),
    *(
        "1,200",
        "1d",
        "NaN",
        "inf",
        "1e999",
        "١٢",
        "0x1F",
        "",
        "-",
        ".",
        "1 2",
        "\x1f4",
        None,
    ),
]
DATE_STRINGS = [
    *(
        "2024-03-10",
        "2024-03-10 02:30:00",
        " 2024-03-12T23:59:59　",
        "03/15/2024",
        "2024-02-29",
        "02/27/2024",
    ),
    *(
        "2023-02-29",
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "2024-3-1",
        "13/01/2024",
        "1677-12-31",
        "2262-01-01",
    ),
    *(
        "2024-03-10 10:00",
        "2024-03-10T10:00:00Z",
        "45292",
        "2024",
        "N/A",
        " ",
        "Null",
        None,
    ),
]
EXCEL_SERIAL_DATES = [
    *(45292 + 13.25 * step for step in range(12)),
    nan,
    inf,
    -inf,
    1e300,
    -90000.0,
    132500.0,
    None,
]
NUMBERS = [
    0.0,
    0.0,
    -0.0,
    1.0,
    2.0,
    2.0,
    2.5,
    4.0,
    7.0,
    -3.0,
    900.0,
    nan,
    inf,
    -inf,
    None,
]

DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def write_edge_case_tables(output_dir: Path, like: str) -> None:
    """Write the edge-case tables, using the schemas of the matching tables in the ``like`` directory."""
    for name, rows in _generate_table_rows(random.Random(7)).items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def write_empty_tables(output_dir: Path, like: str) -> None:
    """Write an empty table with the same schema for each table in the ``like`` directory."""
    for path in Path(like).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)


def _generate_table_rows(rng: random.Random) -> dict[str, list]:
    pick = rng.choice
    labels = [*LABEL_STRINGS, None]

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 4)

    def sample(values, fraction):
        return [value for value in values if rng.random() < fraction]

    def day(offset):
        return date(2025, 1, 1) + timedelta(days=offset)

    def random_ts():
        jitter = timedelta(
            microseconds=pick([0, 0, 0, 0, 1, 500_000, 999_999, 1_000_000])
        )
        return DST_GAP_TIMESTAMP + timedelta(days=rng.randrange(-12, 12)) + jitter

    def random_tied_ts():
        return DST_GAP_TIMESTAMP + timedelta(seconds=pick([0, 0.5, 1]))

    spans = zip(LABEL_STRINGS, [1, 2, 3, 14, 15, 29, 30, 31, 43, 44, 45, *[70] * 8])
    record_keys = [
        (day(i * 2 + offset), name)
        for i, (name, span) in enumerate(spans)
        for offset in sorted({0, span - 1, *sample(range(span), 0.6)})
    ]
    lengths = zip(LABEL_STRINGS, [1, 2, 3, 4, 5, 6, 9, 10, 11, *[24] * 10])
    history = [
        (name, month_end(month), pick(NUMBERS))
        for name, n in lengths
        for month in rng.sample(range(26), n)
    ]
    history += [
        (name, month_end(month), value)
        for name, value in (("blank", None), ("flat", 3.0))
        for month in range(6)
    ]
    months = [month_end(month) for month in range(10, 28)]
    forecast_keys = product(
        LABEL_STRINGS,
        ["cleaned", ""],
        ["seasonal", "boosted", "other"],
        ["fit", "test", "future"],
        months,
    )
    quantiles = [
        None,
        [],
        [1.0] * 6,
        [1.0] * 8,
        [*[1.0] * 6, None],
        [nan] * 7,
        [3.0, 2.0, 1.0, 0.0, -1.0, 2.0, 2.5],
    ]
    models = [
        (
            pick(["cleaned", "", "007", "a/b=c"]),
            pick(LABEL_STRINGS),
            pick(["seasonal", "boosted"]),
        )
        for _ in range(300)
    ]

    return {
        "po_lines": with_duplicates(
            [
                (
                    pick(["1", "2"]),
                    pick(EXCEL_SERIAL_DATES),
                    pick(labels),
                    pick(["s", "S", None]),
                    pick(NUMBER_STRINGS),
                )
                + (
                    pick([day(0), day(0), day(40), None]),
                    pick(["box", "box", "", None]),
                )
                for _ in range(2500)
            ]
        ),
        "po_export": with_duplicates(
            [
                (
                    pick(labels),
                    pick(DATE_STRINGS),
                    pick(labels),
                    pick(labels),
                    pick(NUMBER_STRINGS),
                    pick(labels),
                )
                for _ in range(400)
            ]
            + [(None,) * 6, ("N/A",) * 6]
        ),
        "po_files": [
            (
                i,
                pick([*LABEL_STRINGS, "../x.csv"]),
                random_tied_ts(),
                rng.randbytes(i % 3),
            )
            for i in range(60)
        ],
        "public_holidays": with_duplicates(
            [(pick(["PK", "pk"]), month_end(month), None) for month in range(60)]
        ),
        "demand_records": [
            (*key, pick(labels), pick([*LABEL_STRINGS[:8], *[None] * 8]), pick(NUMBERS))
            for key in record_keys
        ],
        "demand_updates": with_duplicates(
            [
                (
                    i,
                    i % 3,
                    random_tied_ts(),
                    pick([day(30), day(31), day(200), None]),
                    pick([*labels, "new"]),
                )
                + (pick(labels), pick(labels), pick(NUMBERS))
                for i in range(300)
            ]
        ),
        "demand_feed": with_duplicates(
            [
                (
                    pick(labels),
                    random_ts(),
                    pick([random_ts(), random_ts(), random_ts(), None]),
                    pick([None, nan]),
                    pick(NUMBERS),
                )
                for _ in range(600)
            ]
            + [("lone", random_ts(), datetime(1969, 12, 31, 23, 59, 59, 5), None, None)]
        ),
        "events": [
            {
                "event_id": n,
                "ts": DST_GAP_TIMESTAMP,
                "user_id": pick([1, 2, None]),
                "value": pick(NUMBERS),
            }
            for n in range(40)
        ],
        "monthly_history": history,
        "model_forecasts": with_duplicates(
            [
                (*key, pick([0, 1, 2, None]), month, pick(NUMBERS))
                for *key, month in sample(forecast_keys, 0.6)
            ]
        ),
        "quantile_forecasts": with_duplicates(
            [
                (name, epoch, day(45), pick(quantiles[:-1]))
                for name in LABEL_STRINGS
                for epoch in range(4)
            ]
            + [
                (
                    "a",
                    epoch,
                    day(0),
                    [value * (1 + epoch % 3) for value in quantiles[-1]],
                )
                for epoch in range(1, 80, 2)
            ]
        ),
        "tuning_trials": [
            (i, pick([1, 2]), pick(["cleaned", "outliers"]), pick(LABEL_STRINGS))
            + (
                {
                    "n_estimators": pick([50, 60, 7, None]),
                    "learning_rate": 0.1,
                    "max_depth": 3,
                    "min_child_weight": 2,
                },
            )
            + (pick([None, [], rng.choices(NUMBERS, k=2), [2.0], [2.0 + 1e-12]]),)
            for i in range(400)
        ],
        "model_log": [
            (i, pick([-1, 2]), *model, random_tied_ts(), pick([None, None, 0, 3, 3, 8]))
            + (
                pick([None, {"mae": pick(NUMBERS), "rmse": pick(NUMBERS)}]),
                rng.randbytes(i % 4),
            )
            for i, model in enumerate(models)
        ],
        "lineitem": with_duplicates(
            [
                {
                    "l_orderkey": rng.randrange(32),
                    "l_partkey": pick([0, 1, 2, 3, 9, None]),
                    "l_suppkey": pick([0, 0, 1, 9]),
                }
                | {"l_quantity": pick(NUMBERS)}
                for _ in range(600)
            ]
        ),
        "orders": [
            {
                "o_orderkey": n,
                "o_orderdate": (
                    DST_GAP_TIMESTAMP + timedelta(hours=250 * n) if n else None
                ),
            }
            for n in range(30)
        ],
        "part": [
            {"p_partkey": i, "p_name": name}
            for i, name in enumerate(["a", "a", "a ", None])
        ],
        "supplier": [{"s_suppkey": 0, "s_name": "s"}, {"s_suppkey": 1}],
    }
