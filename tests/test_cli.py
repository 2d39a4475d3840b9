import pyarrow.parquet as pq
import pytest

from marketbars.cli import available_queries, main
from marketbars.plans.maintenance import FeatureStore
from tests import made_up
from tests.made_up import make_price_csv, make_request, update, write_folder

pytestmark = pytest.mark.usefixtures("spark")


def test_end_to_end_from_load_to_serving(tmp_path, capsys):
    files = {
        "etfs/A.csv": make_price_csv(range(90)),
        "etfs/B.csv": make_price_csv(range(90), 9000),
    }
    source_dir = write_folder(tmp_path / "source", files)
    output_dir = tmp_path / "output"
    registry_dir = str(tmp_path / "registry")
    requests_dir = tmp_path / "inbox"
    model_path = str(output_dir / "model")
    main(["load", source_dir, str(output_dir), "--train"])

    main(["predict", model_path, "9015", "5"])
    prediction = float(capsys.readouterr().out)
    assert 9000 <= prediction <= 9030
    with pytest.raises(SystemExit, match="refused: negative"):
        main(["predict", model_path, "-1", "5"])

    requests_dir.mkdir()
    pq.write_table(
        made_up.table("predict_requests", [make_request(1, volume="9015", price="5")]),
        requests_dir / "1.parquet",
    )
    main(["promote", registry_dir, "first", "--model", model_path])
    main(["serve", registry_dir, str(requests_dir), str(tmp_path / "service")])
    assert pq.read_table(tmp_path / "service" / "answers")[
        "vol_prediction"
    ].to_pylist() == [prediction]

    main(["score", model_path, str(requests_dir), str(tmp_path / "scored")])
    assert str(prediction) in next((tmp_path / "scored").glob("*.csv")).read_text()


def test_merge_applies_updates_to_feature_store(spark, tmp_path):
    history_path, updates_path, store_dir = (
        str(tmp_path / name) for name in ("history", "updates", "store")
    )
    pq.write_table(
        made_up.table(
            "daily_bars", [{"bar_id": day} | made_up.bar(day=day) for day in range(29)]
        ),
        history_path,
    )
    pq.write_table(
        made_up.table("bar_updates", [update(1, 0, day=29, volume=130.0)]), updates_path
    )
    main(["merge", store_dir, updates_path, "--history", history_path])
    features_df = FeatureStore(spark, f"{store_dir}/features").table.read()
    assert [row.vol_moving_avg for row in features_df.where("refreshed").collect()] == [
        101.0
    ]


def test_runs_query_by_name(small_dir, tmp_path):
    main(["query", "null_census", small_dir, "--output", str(tmp_path / "census")])
    assert pq.read_table(tmp_path / "census").num_rows == 9


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in available_queries().values())
