"""Edge-case rows for the validation rules. All are synthetic and deliberately corrupted for the tests."""

import itertools
import math

from facetwise.domain import GRADES, MEASURES, NUMERIC_COLUMNS
from tests.rows import (
    HEADER,
    LINE,
    at,
    decision,
    make_listing,
    generate_stones,
    make_request,
    shown,
    stone,
)

# Greater than every id in the tables these rows are appended to.
FIRST_ID = 10_000_000

NUMERIC_STRINGS = [
    *(
        None,
        "",
        " ",
        "NA",
        " NA",
        "nan",
        "1.#IND",
        "inf",
        "Infinity",
        "1e999",
        "1e-999",
        "9" * 400,
    ),
    *(
        "1.5d",
        "1.5f",
        "1_0",
        "1,5",
        "0x1p1",
        "1 5",
        ".",
        "+",
        "1e",
        "e1",
        "١.5",
        "1.5\xa0",
        "\x001.5",
        "\x1f1.5",
    ),
    *(
        " 1.25",
        "1.25\n",
        "\x0b1.25\x0c",
        "+1.25",
        "125e-2",
        "1.250",
        "1.",
        ".5",
        "0",
        "-0",
        "0.0",
        "00.10",
        "-1",
    ),
    *(
        "0.2",
        "5.01",
        "5.0100001",
        "43",
        "79.0",
        "10.74",
        "58.9",
        "1e18",
        "9223372036854775808",
        "9" * 40 + ".0",
    ),
]
GRADE_STRINGS = [
    *(None, "", " ", "None", "--"),
    *("ideal", " Ideal", "Ideal\n", "VERY GOOD", "Very  Good", "İdeal", "vs1", "d"),
]


def make_listings() -> list[dict]:
    overrides = [{name: text} for name in NUMERIC_COLUMNS for text in NUMERIC_STRINGS]
    overrides += [{name: text} for name in GRADES for text in GRADE_STRINGS]
    overrides += [{"z": "4.24", "carat": "4.24"}, {"depth_pct": "70"}] * 2
    overrides += [
        {"price": "9100.7"},
        {"listed_at": None},
        {"listed_at": at(31)},
        {"source_id": -4},
    ]
    overrides += [{}] * 1500
    return [
        make_listing(FIRST_ID + i, **override) for i, override in enumerate(overrides)
    ]


def stones() -> list[dict]:
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -6.95,
        0.2,
        5.01,
        10.74,
        58.9,
        31.8,
        61.2,
        1.25,
    ]
    overrides = [{name: value} for name in (*MEASURES, "volume") for value in numbers]
    overrides += [{name: text} for name in GRADES for text in GRADE_STRINGS]
    overrides += [{"price": price} for price in (None, 0, -3, 250_000)]
    overrides += [{"x": 0.0, "y": 0.0}, {"x": 0.0, "y": 0.0, "z": None}]
    overrides += [{}] * 500
    return [
        stone((FIRST_ID + i) * (-1) ** (i % 7 == 0), **override)
        for i, override in enumerate(overrides)
    ]


def split_rows() -> list[dict]:
    def make_split(id_offset: int, side: str, rows: list[dict]) -> list[dict]:
        return [
            {
                "split_id": FIRST_ID + id_offset,
                "side": side,
                "row_key": row["stone_id"],
                **row,
            }
            for row in rows
        ]

    valid_rows = generate_stones(60)
    missing_values = {"carat": math.nan, "volume": None, "cut": "NA", "price": None}
    cut_variants = [
        stone(-i, cut=text, depth_pct=-0.0) for i, text in enumerate(GRADE_STRINGS)
    ]
    return [
        *make_split(1, "train", valid_rows),
        *make_split(2, "test", valid_rows[:3]),
        *make_split(3, "train", [stone(1)] * 300),
        *make_split(3, "test", [stone(1), stone(2)] * 50),
        *make_split(4, "train", [row | missing_values for row in valid_rows[:9]]),
        *make_split(
            4,
            "test",
            valid_rows[:2]
            + [valid_rows[0] | missing_values | {"carat": None, "cut": ""}],
        ),
        *make_split(
            5,
            "train",
            valid_rows
            + [
                stone(-1, cut="??", depth_pct=0.0),
                stone(-2, cut="ideal", depth_pct=0.0),
            ],
        ),
        *make_split(5, "test", cut_variants),
    ]


def make_uploaded_files() -> list[tuple[str | None, list[str]]]:
    long_quoted_field = '"' + 'said ""fine"", twice, ' * 2000 + '"'
    return [
        (None, []),
        (" \t", [LINE]),
        (HEADER, []),
        (HEADER, ["", " \t"]),
        (HEADER, [LINE] * 400),
        (HEADER, [LINE, "1.1,Ideal", ",,,", '""', "\xa0"]),
        (HEADER, [LINE + ","]),
        (HEADER, [LINE, '"open,quote']),
        (HEADER, [LINE, 'in"side']),
        (HEADER, [LINE, '"a" ,b']),
        ('"carat,' + HEADER, [LINE]),
        (HEADER + ",predicted_price", [LINE]),
        (HEADER + ",carat", [LINE + ",x", LINE + ",3"]),
        ("carat," + HEADER, ["none," + LINE]),
        (HEADER + ',"a,""b""",', [f"{LINE},{long_quoted_field},", f'{LINE},"","7"']),
        (
            HEADER,
            [
                "1.25,Premium,F,VS1,61.2,58,6.91,6.95,",
                "1.25,Premium,F,VS1,61.2,58,,6.95,4.24",
            ],
        ),
        (HEADER.replace(",", ";"), [LINE.replace(",", ";")]),
        (
            HEADER.upper().replace(",", " , "),
            [
                "0.5, very good ,f,\tvvs1,99,1,-5,5,3",
                "9,Id\xe9al, ,NA,,,1e100,1e100,1e100",
            ],
        ),
        (
            "whole,big,signed,gap",
            [
                "1,9223372036854775807,+5,1",
                "007,9223372036854775808, -9223372036854775808 ",
            ],
        ),
    ]


def uploads() -> list[dict]:
    return [
        {
            "upload_id": FIRST_ID + i,
            "uploaded_at": at(i),
            "file_name": "stones.csv",
            "header_line": header,
        }
        for i, (header, _) in enumerate(make_uploaded_files())
    ]


def upload_lines() -> list[dict]:
    files_with_orphan = [*make_uploaded_files(), (None, [LINE])]
    return [
        {"upload_id": FIRST_ID + i, "line_no": 3 * line_no, "line_text": line}
        for i, (_, lines) in enumerate(files_with_orphan)
        for line_no, line in enumerate(lines)
    ]


def make_requests() -> list[dict]:
    overrides = [
        {name: text} for name in ("carat", "x", "depth_pct") for text in NUMERIC_STRINGS
    ]
    overrides += [{"cut": text} for text in GRADE_STRINGS] + [
        {"x": "6.95", "y": "6.91"}
    ]
    edge_cases = [
        make_request(2 * FIRST_ID + i, FIRST_ID, i, **override)
        for i, override in enumerate(overrides)
    ]
    minutes = 0, 0, 10, 20, 30, 5000
    held_requests = [
        make_request(FIRST_ID + i, FIRST_ID + 1, minute, carat="0.9")
        for i, minute in enumerate(minutes)
    ]
    return edge_cases + held_requests * 2 + [held_requests[2]] * 200


def decisions() -> list[dict]:
    form = shown(carat="0.9")
    responses = [
        (-1, "confirm", form),
        (0, "confirm", form),
        (11, "decline", None),
        (11, "confirm", form),
        (12, "Decline", form),
        (21, "confirm", form + form[:1]),
        (22, "confirm", form[1:]),
        (23, "confirm", shown(carat="0.90")),
        (24, "confirm", None),
        (25, None, form),
        (26, "confirm", [None, *form[1:]]),
        (31, "confirm", form),
        (4000, "decline", []),
    ]
    rows = [
        decision(FIRST_ID + i, FIRST_ID + 1, *response)
        for i, response in enumerate(responses)
    ]
    return rows * 2 + [decision(2 * FIRST_ID, -7, 0, "decline", form)]


def runs() -> list[dict]:
    metrics_payloads = [
        *(
            None,
            "",
            "null",
            "7",
            '[{"mape_pct": 3}]',
            '{"mape_pct": 3',
            '{"mape_pct": 3} x',
            '{"mape_pct": 3}{}',
        ),
        *(
            '{"mape_pct": 3}, {"mape_pct": 4}',
            '{"mape_pct": 3}]',
            "{'mape_pct': 3}",
            '{"mape_pct": 03}',
        ),
        *(
            '{"mape_pct": NaN}',
            '{"mape_pct": 1e999}',
            '{"mape_pct": true}',
            '{"mape_pct": [3]}',
            '{"mape_pct": "3%"}',
        ),
        *(
            '{"MAPE_PCT": 3}',
            '{"inner": {"mape_pct": 3}}',
            ' {"mape_pct": 3e0}\n',
            '{"mape_pct": " 2.5 "}',
        ),
        *('{"mape_pct": -1}', '{"mape\\u005fpct": 6, "Mape_Pct": 1}'),
    ]
    params = [
        {"param_name": name, "param_text": text}
        for name, text in [("b", None), (None, "x"), ("B", "1")]
    ]
    rows = [
        {
            "model_name": name,
            "finished_at": at(0),
            "params": run_params,
            "metrics_json": text,
        }
        for i, (text, run_params) in enumerate(
            zip(metrics_payloads, itertools.cycle([params, None, []]))
        )
        for name in (f"odd-{i}", "all-odd")
    ]
    rows.append({"model_name": "unfinished", "metrics_json": '{"mape_pct": 1}'})
    return [row | {"run_id": FIRST_ID + i} for i, row in enumerate(rows)] * 2


def make_estimates() -> list[dict]:
    ids = [row["stone_id"] for row in stones()]
    constant_price_ids = ids[-20:]
    mixed_price_ids = ids[-510:-490]

    def make_trial(
        name: str,
        phase: str,
        fold: int | None,
        stone_ids: list[int],
        values: list[float | None],
    ) -> list[dict]:
        common_fields = {
            "study_id": FIRST_ID,
            "model_name": name,
            "phase": phase,
            "fold": fold,
        }
        pairs = zip(stone_ids, itertools.cycle(values))
        return [
            common_fields | {"stone_id": stone_id, "estimate": value}
            for stone_id, value in pairs
        ]

    return [
        *make_trial("perfect", "train", None, constant_price_ids, [9100.0]),
        *make_trial(
            "perfect",
            "test",
            2,
            constant_price_ids[:1] * 900,
            [9100.0, 0.0, -0.0, -5.0],
        ),
        *make_trial(
            "broken",
            "train",
            None,
            [*constant_price_ids, 0],
            [math.nan, None, math.inf],
        ),
        *make_trial("Mixed", "train", 1, mixed_price_ids, [9000.0, 9500.0]),
        *make_trial("Mixed", "test", None, mixed_price_ids, [8000.0]),
        *make_trial("Mixed", "cv", None, mixed_price_ids, [1.0]),
        *make_trial("Mixed", "cv", 1, mixed_price_ids, [7000.0]),
        *make_trial("Mixed", "cv", 2, constant_price_ids, [7000.0]),
        *make_trial("Mixed", "holdout", None, mixed_price_ids, [7000.0]),
    ]


EDGE_CASE_GENERATORS = {
    "stones_raw": make_listings,
    "stone_features": stones,
    "split_rows": split_rows,
    "uploads": uploads,
    "upload_lines": upload_lines,
    "quote_requests": make_requests,
    "quote_decisions": decisions,
    "training_runs": runs,
    "trial_estimates": make_estimates,
    "model_inputs": list,
    "model_nodes": list,
}
