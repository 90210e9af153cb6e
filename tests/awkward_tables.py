"""Input tables extended with edge cases that their data contracts allow. All added rows are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from oddsmith.functions.metrics import SCREENING_METRICS
from oddsmith.sources.tables import CAMPAIGN_COLUMNS

NAN, INF = float("nan"), float("inf")
HEADER = ",".join(CAMPAIGN_COLUMNS)

# Synthetic, deliberately corrupted values. Each entry overrides fields of one valid record.
EDGE_CASE_CAMPAIGNS = [
    *({name: None} for name in CAMPAIGN_COLUMNS),
    {name: None for name in CAMPAIGN_COLUMNS if name != "state"},
    *({"goal": goal} for goal in (NAN, INF, -INF, -0.0, -5.0)),
    *(
        {"usd_pledged": amount, "backers_count": 8}
        for amount in (NAN, INF, 3.0, -3.0, 1.0)
    ),
    {"launched_at": 2**40, "created_at": -(2**40), "deadline": 2**40 - 1},
    {"launched_at": 0, "created_at": 0, "deadline": -1},
    {"name": " \u3000 ", "blurb": "a\x1fb\x85c\u200bd é \U0001f600"},
    *({"state": state} for state in ("Failed", " failed", "", "live")),
    *(
        {"category": text}
        for text in (
            '{"slug":"Play/kits"}',
            '{"slug":"a`b.c\\/d"}',
            '{"slug":"\\ud83d\\ude00"}',
            '{"slug":"\ufb01"}',
            '{"slug":"it\'s ${x}"}',
            '{"slug":""}',
            '{"slug":12}',
            '{"parent":{"slug":"play"}}',
            '{"slug":"play"} trailing',
            '{"slug":"play","id":',
            "{'slug':'play'}",
            '[{"slug":"play"}]',
        )
    ),
]


def make_csv_record(**overrides: str) -> str:
    """Build a CSV export record in ``HEADER`` order, using valid defaults for unspecified fields."""
    defaults = '3,A pitch,"{""slug"":""play/kits""}",US,1600000000,1603000000,500.0,1600500000,A name,false,failed,30.5'
    return ",".join(
        (
            dict(zip(CAMPAIGN_COLUMNS, defaults.split(","), strict=True)) | overrides
        ).values()
    )


# Synthetic, deliberately corrupted export files.
EDGE_CASE_FILES = {
    "a+b 100% [é] {1}.csv": f'\ufeff{HEADER}\r\n\r\n{make_csv_record(blurb='"two\r\n\r\nlines, ""quoted"""')}\r\n',
    "Upper first.csv": f"\n\n{HEADER},extra\n{make_csv_record(name=' NA ')}\n{make_csv_record(name='"NA"')},1,2,3\n4,short\n",
    "bad values.csv": "\n".join(
        [
            HEADER,
            HEADER,
            make_csv_record(goal='"5,000"', staff_pick="maybe"),
            make_csv_record(backers_count="9223372036854775808"),
            make_csv_record(backers_count=" 1"),
            make_csv_record(goal="Infinity"),
            make_csv_record(goal="1d"),
            make_csv_record(
                goal="+.5e1",
                staff_pick="TRUE",
                backers_count="+007",
                state="successful",
            ),
        ]
    ),
    "empty.csv": "",
    "blank.csv": "\r\n\n",
    "header only.csv": HEADER,
    "misspelled.csv": f"{HEADER.replace('goal', 'Goal')}\n{make_csv_record()}\n",
    "year=2020/nested.csv": f"{HEADER}\n{make_csv_record()}\n",
    "folder.csv/nested.csv": f"{HEADER}\n{make_csv_record()}\n",
    "shouting.CSV": f"{HEADER}\n{make_csv_record()}\n",
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    row_factories = {
        "campaigns": _make_campaigns,
        "new_campaigns": _make_new_campaigns,
        "export_files": _make_export_files,
        "predictions": _make_predictions,
        "fold_scores": _make_fold_scores,
        "model_terms": _make_model_terms,
        "embeddings": _make_embeddings,
    }
    for name, make_rows in row_factories.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        pq.write_table(
            pa.Table.from_pylist([*make_rows(rows), *rows], table.schema),
            target_dir / f"{name}.parquet",
        )


def write_files(folder: Path, files: dict[str, str]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content.encode())
    return str(folder)


def export_files(data_dir: str) -> dict[str, str]:
    table = pq.read_table(f"{data_dir}/export_files.parquet")
    return dict(zip(table["path"].to_pylist(), table["content"].to_pylist()))


def _make_row_variants(
    base_row: dict, key_column: str, overrides: Iterable[dict]
) -> list[dict]:
    return [
        base_row | {key_column: -i} | override
        for i, override in enumerate(overrides, 1)
    ]


def _finished(rows: list[dict]) -> dict:
    return next(
        row for row in rows if row["state"] == "successful" and None not in row.values()
    )


def _make_campaigns(rows: list[dict]) -> list[dict]:
    return _make_row_variants(
        _finished(rows),
        "row_id",
        [*EDGE_CASE_CAMPAIGNS, *[{}] * 40, {"row_id": 2**63 - 1}],
    )


def _make_new_campaigns(rows: list[dict]) -> list[dict]:
    live_overrides = [
        override | {"state": "live"}
        for override in ({"goal": None}, {"category": '{"slug":"unheard of"}'})
    ]
    variants = _make_row_variants(
        _finished(rows), "row_id", [*EDGE_CASE_CAMPAIGNS, *live_overrides]
    )
    return variants + variants[-5:]


def _make_export_files(rows: list[dict]) -> list[dict]:
    overrides = [
        {"path": path, "content": content, "arrived_at": datetime(2020 + i % 2, 6, 1)}
        for i, (path, content) in enumerate(EDGE_CASE_FILES.items())
    ]
    return _make_row_variants(rows[0], "file_id", overrides)


def _make_predictions(rows: list[dict]) -> list[dict]:
    true_negative = {"label": 0, "prediction": 0, "fold": 3, "row_id": -1}
    return _make_row_variants(
        rows[0],
        "prediction_id",
        [
            *(
                true_negative | {"model_name": "only zeros", "probability": p}
                for p in (NAN, 1.5, -0.1, 1.0, 0.0, None)
            ),
            true_negative | {"model_name": "never judged", "label": 2},
            true_negative
            | {
                "model_name": "always wrong",
                "prediction": 1,
                "fold": None,
                "row_id": 10**15,
            },
            *(
                true_negative
                | {"model_name": "one in eight", "prediction": int(i > 0), "row_id": -3}
                for i in range(8)
            ),
        ],
    )


def _make_fold_scores(rows: list[dict]) -> list[dict]:
    def make_run(
        feature: str, run_no: int, n_folds: int, **first_fold_overrides: float | None
    ) -> list[dict]:
        base_row = rows[0] | {"study_id": -1, "feature": feature, "run_no": run_no}
        fold_rows = [
            base_row
            | {"fold": fold}
            | dict.fromkeys(SCREENING_METRICS, fold % 2 / run_no)
            for fold in range(n_folds)
        ]
        return [fold_rows[0] | first_fold_overrides, *fold_rows[1:]]

    return [
        *make_run("overfull", 1, 15),
        *make_run("overfull", 2, 16),
        *make_run("undefined", 1, 15),
        *make_run("undefined", 3, 15, bic=INF, ppv=NAN, npv=None) * 2,
        *make_run("stopped", 1, 1),
        *make_run("late starter", 2, 15),
    ]


def _make_model_terms(rows: list[dict]) -> list[dict]:
    terms = [
        (-1, "no such term", 2.0, 0.0, 0.5),
        (-2, "goal", 0.0, 1.0, 0.0),
        (-3, "staff_pick_0", 1.0, 3.0, 0.1),
        (-3, "category_play", 1.0, 7.0, 0.7),
        (-4, "country_US", 0.0, 1.0, 1.0),
        (-4, "intercept", 0.5, 2.0, 1.0),
    ]
    return [dict(zip(rows[0], term)) for term in terms]


def _make_embeddings(rows: list[dict]) -> list[dict]:
    vector = rows[0]["embedding"]
    invalid_embeddings = [
        None,
        [],
        vector[1:],
        [*vector, 0.0],
        *([value, *vector[1:]] for value in (None, NAN, INF)),
    ]
    return _make_row_variants(
        rows[0],
        "vec_id",
        [
            *({"embedding": embedding} for embedding in invalid_embeddings),
            *({"label": label} for label in (None, 77, *[rows[0]["label"]] * 20)),
            rows[1] | {"vec_id": 10**12},
        ],
    )
