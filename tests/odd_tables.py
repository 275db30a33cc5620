"""Generate small source tables that cover the edge cases of each format.

All data is synthetic, including the corrupted files and the error messages.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "text": pa.string(),
}
ARROW_TYPES["time"] = pa.timestamp("us", "UTC")
MEASUREMENT_SCHEMA = "upc_id long, t int, dollars double, units double, acv double, avgunitprice double, updated_at time"
SCHEMAS = {
    "obs_table": f"obs_id long, {MEASUREMENT_SCHEMA}",
    "upc_table": "upc_id long, brand_id long, thg_category text, brandlow text, description text, updated_at time",
    "brand_table": "brand_id long, brandhigh text, manufacturer text, description text, updated_at time",
    "regroup_rules": "rule_no long, old_category text, new_category text",
    "obs_feed": f"change_id long, obs_id long, op text, {MEASUREMENT_SCHEMA}, received_at time",
    "input_files": "path text, content text, modified_at time",
    "manifest_lines": "manifest text, line_no int, line text",
    "chain_lines": "path text, line_no int, line text",
    "draw_lines": "path text, line_no int, line text",
    "chain_runs": "run_id long, input_path text, attempt int, chain int, rng_key long, machine_id long, "
    "started_at time, seconds double, exit_code int, message text",
}

START_TIME = datetime(2022, 3, 26, 22, tzinfo=UTC)
BIG_ID = 2**60 + 1
BRANDS = [
    "Green Farm",
    None,
    "",
    "A/B\\C: 100% #1 + é食",
    "ALL OTHER",
    "all other",
    ' "Quoted", Co. ',
    "Green Farm",
]
CATEGORIES = ["YOGURT", "KEFIR", "JUICE", "SALSA", "HUMMUS", "DIPS"] * 3 + [
    "YOGURT ",
    "Juice",
    "KIDS' TEA/É",
    None,
]
REGROUP_RULES = [
    (30, "DIPS", "SPREADS & É"),
    (10, "HUMMUS", "DIPS"),
    (40, "SALSA", "DIPS"),
    (20, "KEFIR", "MILK/YOGURT"),
]
INVALID_NUMBERS = [
    "",
    "nan",
    "-nan",
    "inf",
    "-inf",
    "NA",
    "Infinity",
    "1d",
    "0x10",
    "1e999",
    "1.2.3",
    " ",
    "1 2",
]
FOLDERS = ["YOGURT/", "YOGURT/", "DIPS & É/", "TEA/COFFEE/", ""]
GROUP_NAMES = ["Plain", "Co._#1+100%", 'é食,"q"', "Seven_7", "", "Re:fresh[1]*"]


def write_edge_case_tables(folder: Path, seed: int = 7, empty: bool = False) -> str:
    rng = random.Random(seed)
    tables = {**_make_sales_tables(rng), **_make_study_tables(rng)}
    for name, schema in SCHEMAS.items():
        write_table(
            folder / f"{name}.parquet",
            schema,
            [] if empty else rng.sample(tables[name], len(tables[name])),
        )
    return str(folder)


def write_table(path: Path, schema: str, rows: list[tuple]) -> None:
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(", "))
        ]
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def _maybe_replace(
    rng: random.Random, value: object, replacements: list, probability: float
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _make_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_measurement(upc_id: int, t: int, level: float, error_rate: float) -> tuple:
        dollars = round(
            level
            * math.exp(rng.gauss(0.002 * t, 0.2))
            * _maybe_replace(rng, 1, [30], error_rate),
            2,
        )
        values = (
            dollars,
            float(round(dollars / rng.uniform(2, 3))),
            round(rng.uniform(3, 60), 1),
            2.5,
        )
        values = [
            _maybe_replace(
                rng, v, [None, math.nan, math.inf, -math.inf, 0.0, -v], error_rate
            )
            for v in values
        ]
        updated_at = START_TIME + timedelta(hours=rng.randrange(4))
        upc_id, t, updated_at = (
            _maybe_replace(rng, v, [None], error_rate) for v in (upc_id, t, updated_at)
        )
        return upc_id, t, *values, updated_at

    upc_ids = [-5, *range(1, 39), BIG_ID]
    rows = [
        make_measurement(upc_ids[0], rng.randrange(100, 125), 50, 0.02)
        for _ in range(150)
    ]
    for upc_id in [*upc_ids[1:], 999]:
        first_period, error_rate = rng.choice(
            [-2, 1, 40, 90, 100, 120, 140]
        ), rng.choice([0, 0.004, 0.03])
        level = rng.choice([60, 900, 2500])
        for t in range(
            first_period,
            min(157, first_period + rng.choice([1, 2, 5, 12, 13, 30, 60, 160])),
        ):
            rows += [
                make_measurement(upc_id, t, level, error_rate)
                for _ in range(_maybe_replace(rng, 1, [0, 2, 4], 2 * error_rate))
            ]
    # Constant series with totals exactly at or just above the product thresholds.
    for upc_id, dollars, units in (
        (50, 100.0, 30.0),
        (51, 100.1, 25.0),
        (52, 100.1, 25.1),
    ):
        rows += [
            (upc_id, t, dollars, units, 20.0, 4.0, START_TIME) for t in range(110, 130)
        ]

    change_feed = []
    for change_id in rng.sample(range(1000), 260):
        obs_id = _maybe_replace(
            rng, rng.choice([*range(170, 230), *range(9000, 9040)]), [None], 0.03
        )
        op = _maybe_replace(rng, rng.choice("UUUD"), [None, "", "u", "X"], 0.1)
        values = make_measurement(
            rng.choice([*upc_ids[:6], 999]), rng.randrange(100, 162), 9000, 0.04
        )
        received_at = START_TIME + timedelta(hours=rng.choice([3, 168, 169, 400]))
        change_feed += [(change_id, obs_id, op, *values, received_at)] * _maybe_replace(
            rng, 1, [2, 3], 0.2
        )

    products = [
        (
            upc_id,
            _maybe_replace(
                rng, rng.choice([0, 0, 0, *range(len(BRANDS))]), [None, 77], 0.1
            ),
            rng.choice(CATEGORIES),
            rng.choice(["Farm", "farm", "Fa rm/é", None]),
            rng.choice([None, "", ' a,"b"\nc\\ ']),
            START_TIME,
        )
        for upc_id in [*upc_ids, 50, 51, 52]
    ]
    return {
        "obs_table": [(obs_id, *row) for obs_id, row in enumerate(rows)],
        "upc_table": products,
        "brand_table": [
            (i, name, rng.choice(["Maker", None]), "of the brand", None)
            for i, name in enumerate(BRANDS)
        ],
        "regroup_rules": REGROUP_RULES,
        "obs_feed": change_feed,
    }


def _make_study_tables(rng: random.Random) -> dict[str, list[tuple]]:
    inputs = []
    draw_lines = []
    chain_lines = []
    runs = []
    manifest_entries = ["", '"', "é", "—", "..rc", "a/.b.c", "x/y.z/", "gone/1_x.R"]
    for group_index in range(44):
        group = f"{rng.choice(FOLDERS)}{group_index}_{rng.choice(GROUP_NAMES)}"
        n_products = rng.choice([1, 2, 3, 5])
        if group_index != 43:
            inputs.append(
                (
                    f"{group}.R",
                    _make_input_text(rng, group_index, n_products),
                    START_TIME,
                )
            )
        manifest_entries += rng.choice(
            [[f"{group}.R"]] * 6
            + [[], [f"{group}.R"] * 2, [f"{group}.R "], [f"{group}.csv"]]
        )
        if rng.random() < 0.7:
            header = _make_header(
                rng, n_products + _maybe_replace(rng, 0, [-1, 1], 0.2)
            )
            draw_lines += _number_lines(
                rng, f"{group}.csv", _make_output_lines(rng, header, 0.25)
            )
        if group_index % 4 == 0:
            header, error_rate = _make_header(rng, n_products), rng.choice([0, 0, 0.25])
            for chain in (
                chain for chain in range(10) if rng.random() >= error_rate / 2
            ):
                lines = _make_output_lines(
                    rng,
                    _maybe_replace(
                        rng, header, [_make_header(rng, n_products)], error_rate
                    ),
                    error_rate,
                )
                footer = _maybe_replace(
                    rng, "# Elapsed Time: 3 s", ["#  Elapsed", "-1,2"], error_rate
                )
                chain_lines += _number_lines(
                    rng, f"{group}_{chain}.csv", ["# uses lp__", *lines, footer]
                )
        for attempt in range(1, rng.choice([1, 2, 2, 3, 4])):
            error_rate = rng.choice([0, 0.1, 0.5])
            for chain in (
                c
                for c in [*range(10), rng.randrange(9)]
                if rng.random() >= error_rate / 2
            ):
                seconds = round(rng.uniform(10, 20) * rng.choice([1, 1, 1, 1, 400]), 3)
                seconds = _maybe_replace(
                    rng,
                    seconds,
                    [None, math.nan, math.inf, -1.0, 0.0, 59.999],
                    error_rate,
                )
                exit_code = _maybe_replace(rng, 0, [None, 70, -9], error_rate)
                started_at = START_TIME + timedelta(seconds=len(runs))
                run_record = (
                    len(runs),
                    f"{group}.R",
                    attempt,
                    chain,
                    559 + 2 * attempt,
                    1,
                    started_at,
                    seconds,
                    exit_code,
                )
                runs += [(*run_record, None)] * _maybe_replace(rng, 1, [2], 0.1)
    for chain in range(1, 9):
        chain_lines += _number_lines(
            rng, f"YOGURT/no_draws_{chain}.csv", ["lp__,brand_growth", "# Elapsed"]
        )
    manifest_lines = _number_lines(
        rng, "list one", manifest_entries[::2]
    ) + _number_lines(rng, "_list.é", manifest_entries[1::2])
    table_names = (
        "input_files",
        "manifest_lines",
        "draw_lines",
        "chain_lines",
        "chain_runs",
    )
    return dict(
        zip(table_names, (inputs, manifest_lines, draw_lines, chain_lines, runs))
    )


def _make_input_text(rng: random.Random, group_index: int, n_products: int) -> str:
    """Return the text of a model input file. The lowest group indices each get a specific defect; the rest are valid."""
    lengths = [rng.randrange(2, 9) for _ in range(n_products)]
    upc_ids = rng.sample([BIG_ID, *range(100, 120)], n_products)
    rows = [(i, age) for i, length in enumerate(lengths) for age in range(length)]
    rows = sorted(rows, key=lambda row: row[1]) if group_index % 7 == 6 else rows
    fields = {
        "t": [5 + i + age for i, age in rows],
        "time_since_start": [
            rng.choice([age, f"{age}.0", f"{age}e0"]) for _, age in rows
        ],
        "upc_in_brand": [i + 1 for i, _ in rows],
        "obs_id": list(range(len(rows))),
        "upc_id": [
            (
                upc_ids[i]
                if upc_ids[i] == BIG_ID or group_index % 3
                else f"{upc_ids[i]:.4e}"
            )
            for i, _ in rows
        ],
        "brand_id": [group_index % 10] * len(rows),
        **{
            name: [round(rng.uniform(20, 60), 2) for _ in rows]
            for name in ("dollars", "units", "acv")
        },
        "avgunitprice": [_maybe_replace(rng, 2.5, INVALID_NUMBERS, 0.2) for _ in rows],
        "obs_per_upc": lengths,
        "N_upc": [n_products],
        "N_obs": [len(rows)],
    }
    faults = [
        *[
            ("dollars", "NA"),
            ("dollars", 0),
            ("upc_id", "nan"),
            ("t", 2.5),
            ("t", 3e9),
            ("t", 99),
            ("brand_id", 77),
        ],
        *[
            ("upc_in_brand", 9),
            ("obs_per_upc", 50),
            ("N_obs", 1),
            ("N_upc", "1, 1"),
            ("time_since_start", "4, 5"),
        ],
    ]
    if group_index < len(faults):
        fields[faults[group_index][0]][-1] = faults[group_index][1]
    statements = []
    for name, values in rng.sample(list(fields.items()), len(fields)):
        body = rng.choice([",", ", ", ",\n  "]).join(map(str, values))
        body = body if "," not in body and rng.random() < 0.7 else f"c({body})"
        statements.append(name + rng.choice([" <- ", " <-\n"]) + body + "\n")
    text = "".join(statements)
    corrupted_texts = [
        "",
        text[: len(text) // 2],
        "upc_id <- c(1, 2, 3)\n" + text,
        text + "dollars <- c(1, 2,",
        "units <- c(1, 2,\n" + text.replace("units <-", "Units <-"),
        text + "my_t <- c(1, 2)\n t <- c(3)\nstray, words, )\n",
        text + "acv <- c( )",
        text + "brand_id <- c(NA, 3)",
    ]
    return (
        corrupted_texts[group_index - len(faults)]
        if 0 <= group_index - len(faults) < len(corrupted_texts)
        else text
    )


def _make_header(rng: random.Random, n_products: int) -> list[str]:
    standard_names = [
        "accept_stat__",
        "treedepth__",
        "divergent__",
        "energy__",
        "brand_level",
        "brand_growth",
        "brand_sigma",
    ]
    edge_case_names = ["brand_growth", "brand_Growth", "brand_s.1", "Brand_r"]
    edge_case_names += ["upc_sigma", "upc_cov.1.1", "upc_level.01", "z.7", ""]
    names = [name for name in standard_names if rng.random() < 0.92] + rng.sample(
        edge_case_names, 2
    )
    names += [
        f"{param}.{i + 1}"
        for param in ("upc_level", "upc_trend")
        for i in range(n_products)
    ]
    return ["lp__", *rng.sample(names, len(names))]


def _make_output_lines(
    rng: random.Random, header: list[str], error_rate: float
) -> list[str]:
    n_draws = _maybe_replace(rng, rng.choice([9, 11, 14, 70]), [0, 1, 3], error_rate)
    columns = []
    for name in header:
        ar_coefficient = rng.choice([0, 0, 0.8, 1])
        invalid_rate = rng.choice([0] * 20 + [0.2] * 4 + [1])
        value = 0.0
        column = []
        noise_sd = _maybe_replace(rng, 0.1, [0], 0.08)
        for _ in range(n_draws):
            value = ar_coefficient * value + rng.gauss(0, noise_sd)
            overrides = {
                "treedepth__": rng.randrange(11, 15),
                "divergent__": rng.randrange(2),
            }
            overrides["brand_sigma"] = 0.3 + value
            draw = overrides.get(name, 3.3 + value if "level" in name else value)
            column.append(
                _maybe_replace(
                    rng,
                    rng.choice(["{:.7g}", " {:+.6E} "]).format(draw),
                    INVALID_NUMBERS,
                    invalid_rate,
                )
            )
        columns.append(column)
    draws = [
        ",".join(_maybe_replace(rng, row, [row[:3], row + row], error_rate / 3))
        for row in zip(*columns)
    ]
    header_line = ",".join(header)
    lines = _maybe_replace(
        rng,
        [header_line, *draws],
        [draws, [*draws[:1], header_line, *draws[1:]]],
        error_rate,
    )
    malformed_lines = _maybe_replace(rng, [], [["lp__,brand_x"], ["lost"]], error_rate)
    return [*lines, "", "# note, with, commas", *draws[:1], *malformed_lines]


def _number_lines(rng: random.Random, path: str, lines: list[str]) -> list[tuple]:
    step = rng.choice([1, 1, 7])
    return [(path, 1 + step * i, line) for i, line in enumerate(lines)]
