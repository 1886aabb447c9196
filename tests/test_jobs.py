"""Test the jobs end to end: CSV input, the command line, and reruns after an interruption."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from shelfcast.__main__ import main
from shelfcast.models.catalog import FAMILIES, Predictor
from shelfcast.operators.group_values import single_column_levels
from shelfcast.operators.imputation import ImputationStep
from shelfcast.plans.cleaning import clean_table
from shelfcast.plans.recipe import CleaningRecipe
from shelfcast.plans.retail import (
    COLUMN_TYPES,
    FEATURES,
    IDENTIFIERS,
    ITEM,
    OUTLET,
    PRICE,
    SALES,
    WEIGHT,
)
from shelfcast.plans.submission import (
    train_from_raw_table,
    score_raw_table,
    submit_tables,
)
from shelfcast.plans.training import Trainer
from shelfcast.sources.csv_lines import read_lines
from shelfcast.sources.csv_tables import (
    CSV_OPTIONS,
    publish_numeric_csv,
    read_plain_csv,
    read_published_csv,
)
from shelfcast.sources.tables import read_table, create_local_table
from shelfcast.sources.versions import Versions
from tests import brute_force
from tests.support import Stopped, assert_same_rows, settings, fail_before_publishing

SMALL_RECIPE = CleaningRecipe(
    ("shop", "area"), {"area": [ImputationStep("mode", single_column_levels("shop"))]}
)
FAST_MODEL_SETTINGS = {
    "rf": {"n_estimators": 12},
    "hgb": {"max_iter": 3, "max_depth": 2},
}


def read_csv_parts(folder) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(path, dtype=str) for path in Path(folder).glob("*.csv")
    )


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args) -> dict:
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_cli


@pytest.fixture(scope="module")
def raw(tiny_dir) -> dict[str, pd.DataFrame]:
    split_pdfs = {
        split: pd.read_parquet(f"{tiny_dir}/shelf_{split}.parquet")
        for split in ("train", "test")
    }
    return {
        split: pdf.drop(columns="row_id").convert_dtypes()
        for split, pdf in split_pdfs.items()
    }


@pytest.fixture(scope="module")
def raw_folder(raw, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("raw")
    for split, pdf in raw.items():
        single_line_pdf = pdf.replace(r"[\r\n]", " ", regex=True)
        single_line_pdf.rename(columns=str.title).to_csv(
            folder / f"{split}.csv", index=False
        )
    # Both malformed files are synthetic test data.
    (folder / "train_broken.csv").write_text(
        'Item_Identifier,Outlet_Identifier\n"FD1,OUT1\nFD1,OUT1,surplus\n'
    )
    (folder / "train_nameless.csv").write_text("Item_Identifier\nFD1\n")
    return folder


@pytest.fixture(scope="module")
def numeric(spark, tiny_dir):
    return read_table(spark, tiny_dir, "model_train"), read_table(
        spark, tiny_dir, "model_test"
    )


def test_profile_reports_files_and_missing_values(command, raw, raw_folder, tmp_path):
    paths = command("profile", raw_folder, tmp_path)["reports"]
    reports = {name: pd.read_parquet(path) for name, path in paths.items()}
    file_report = reports["files"].set_index("file_name")
    assert (
        file_report.full_lines["train.csv"] == len(raw["train"])
        and not file_report.accepted["train_nameless.csv"]
    )
    missing_counts = (
        reports["gaps"].set_index(["split_name", "column_name"]).missing_rows
    )
    assert missing_counts["test", WEIGHT] == raw["test"][WEIGHT].isna().sum()
    assert len(reports["dependencies"]) == 14


def test_clean_then_train_then_score(command, raw, raw_folder, tiny_dir, tmp_path):
    clean_result = command("clean", raw_folder, tmp_path / "new" / "cleaned")
    folder = Path(clean_result["train"]["folder"])
    for split, columns in (("train", COLUMN_TYPES), ("test", FEATURES)):
        cleaned_pdf = read_csv_parts(folder.parent / split / "table").astype(float)
        assert list(cleaned_pdf.columns) == ["row_id", *columns] and len(
            cleaned_pdf
        ) == len(raw[split])
    reject_counts = (
        pd.read_parquet(folder.parent / "rejects").reason.value_counts().to_dict()
    )
    assert reject_counts == {
        f"file lacks {OUTLET}": 2,
        "invalid quoting": 1,
        "more fields than the header": 1,
    }
    report = json.loads((folder / "report.json").read_text())
    missing_counts = [
        row["missing_rows"]
        for row in report["missing_by_stage"]
        if row["column_name"] == WEIGHT
    ]
    assert (
        missing_counts == sorted(missing_counts, reverse=True)
        and missing_counts[-1] == 0
    )
    assert missing_counts[0] == sum(
        row["filled_rows"] for row in report["fills"] if row["target"] == WEIGHT
    )
    conflicts = pd.read_parquet(folder / "conflicts").query(f"target == '{WEIGHT}'")
    assert len(conflicts) == (raw["train"].groupby(ITEM)[WEIGHT].nunique() > 1).sum()

    train_result = command(
        "train",
        tmp_path / "new" / "cleaned",
        tmp_path,
        "--model",
        " Ridge",
        "--grid",
        '{"alpha": [2]}',
    )
    assert train_result["best_params"]["alpha"] == 2
    assert (
        train_result["metrics"]["in_sample"]["r2"]
        > train_result["metrics"]["five_fold"]["r2_mean"]
        > 0
    )
    predictions = read_csv_parts(f"{train_result['folder']}/test_predictions")
    assert list(predictions.columns) == [*IDENTIFIERS, SALES] and len(
        predictions
    ) == len(raw["test"])
    assert predictions[SALES].isna().sum() == len(
        pd.read_parquet(f"{train_result['folder']}/unusable/test")
    )

    input_path = f"{tiny_dir}/model_test.parquet"
    score_result = command(
        "score", input_path, tmp_path / "scores", "--models", tmp_path
    )
    assert len(read_csv_parts(score_result["folder"])) == len(
        pd.read_parquet(input_path)
    )


def test_run_preserves_original_identifiers_in_predictions(
    command, raw, raw_folder, tiny_dir, tmp_path
):
    run_result = command(
        "run", raw_folder, tmp_path, "--model", "linreg", "--validation-share", 0.5
    )
    predictions = read_csv_parts(f"{run_result['folder']}/test_predictions")
    assert sorted(predictions[ITEM].dropna()) == sorted(raw["test"][ITEM].dropna())
    input_path = f"{tiny_dir}/shelf_test.parquet"
    score_result = command(
        "score",
        input_path,
        tmp_path / "scores",
        "--models",
        tmp_path,
        "--model",
        "linreg",
        "--raw",
    )
    assert sorted(read_csv_parts(score_result["folder"])[ITEM].dropna()) == sorted(
        predictions[ITEM].dropna()
    )


def test_scoring_raw_csv_matches_scoring_equivalent_dataframe(
    spark, command, raw, tiny_dir, tmp_path
):
    train_from_raw_table(read_table(spark, tiny_dir, "shelf_train"), f"{tmp_path}/run")
    input_pdf = (
        raw["test"].replace(r"[\r\n]", " ", regex=True).replace("", None).head(200)
    )
    (input_dir := tmp_path / "delivery").mkdir()
    input_pdf[:100].assign(Note="x", **{SALES: 1.0}).iloc[:, ::-1].to_csv(
        input_dir / "a.csv", index=False
    )
    input_pdf[100:].drop(columns=WEIGHT).to_csv(input_dir / "b.csv", index=False)
    input_pdf.to_csv(input_dir / "train.csv", index=False)
    # This malformed file is synthetic test data.
    (input_dir / "c.csv").write_text(f'{ITEM},{OUTLET}\n"FD1,OUT1\n')

    folder = command(
        "score", input_dir, tmp_path / "scores", "--models", tmp_path / "run", "--raw"
    )["folder"]
    df = spark.createDataFrame(
        pa.Table.from_pandas(input_pdf.reset_index(names="row_id"))
    )
    df = df.withColumn(WEIGHT, when(col("row_id") < 100, col(WEIGHT)))
    expected_df = score_raw_table(
        df, f"{tmp_path}/run", "ridge", f"{tmp_path}/expected"
    ).drop("row_id")
    assert_same_rows(
        spark.read.options(**CSV_OPTIONS).csv(
            f"{folder}/predictions", expected_df.schema
        ),
        expected_df,
    )
    assert list(pd.read_parquet(f"{folder}/rejects").reason) == ["invalid quoting"]
    assert expected_df.dropna(subset=SALES).count() > 150


def test_plain_numeric_csv_supports_training_feature_ranking_and_scoring(
    command, tiny_dir, tmp_path
):
    split_pdfs = {
        split: pd.read_parquet(f"{tiny_dir}/model_{split}.parquet")
        for split in ("train", "test")
    }
    split_pdfs["train"].drop(columns="row_id").rename(columns=str.title).to_csv(
        tmp_path / "train.csv", index=False
    )
    split_pdfs["test"].iloc[:, :0:-1].to_csv(
        tmp_path / "test.csv", index=False, na_rep="NA"
    )
    options = (
        "--test",
        tmp_path / "test.csv",
        "--grid",
        '{"alpha": [2]}',
        "--rank-features",
    )
    folder = Path(
        command("train", tmp_path / "train.csv", tmp_path / "models", *options)[
            "folder"
        ]
    )

    sample = brute_force.Sample.of(split_pdfs["train"])
    weights, intercept = brute_force.ridge(sample.x, sample.y, 2)
    expected = np.sort(sample.scaled(split_pdfs["test"]) @ weights + intercept)
    scores_dir = command(
        "score",
        tmp_path / "test.csv",
        tmp_path / "scores",
        "--models",
        tmp_path / "models",
    )["folder"]
    for predictions_dir in (folder / "test_predictions", scores_dir):
        assert np.sort(
            read_csv_parts(predictions_dir)[SALES].astype(float)
        ) == pytest.approx(expected, nan_ok=True)

    rankings = (
        pd.read_json(folder / "rankings.json").groupby("method").feature.agg(list)
    )
    correlations = (
        split_pdfs["train"][sample.features].corrwith(split_pdfs["train"][SALES]).abs()
    )
    assert rankings["pearson"] == rankings["f"] == list(correlations.nlargest(10).index)
    assert rankings["forest"][0] == PRICE and len(rankings["mutual_info"]) == 10
    assert json.loads((folder / "features.json").read_text()) == list(FEATURES)


def test_read_plain_csv_preserves_index_and_rejects_invalid_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",Net Weight,y\n7,1e-3,-inf\n3,,NaN\n")
    df = read_plain_csv(spark, str(tmp_path))
    assert df.columns == ["row_id", "row_index", "net_weight", "y"]
    assert_same_rows(df, [(7, 7.0, 0.001, -np.inf), (3, 3.0, None, None)])
    (tmp_path / "b.csv").write_text(",Net Weight,y\n8,9kg,1\n")
    with pytest.raises(ValueError, match="non-numeric column.s. net_weight$"):
        read_plain_csv(spark, str(tmp_path))
    (tmp_path / "b.csv").write_text(",y,Net Weight\n8,9,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_plain_csv(spark, str(tmp_path))


def test_invalid_command_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", str(tmp_path), str(tmp_path), "--model", "lasso"])
    assert "Unknown model 'lasso'" in capsys.readouterr().err


def test_read_lines_preserves_order_across_partitions(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {number}" for number in range(400)]
        for name in ("a.csv", "b.csv")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8-sig")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path))
        assert_same_rows(
            lines_df.select("line_id", "line"),
            list(enumerate(lines_by_file["a.csv"] + lines_by_file["b.csv"])),
        )


def test_interrupted_write_preserves_old_table_and_rerun_replaces_it(spark, tmp_path):
    old_rows = [(1, 0.1 + 0.2), (2, 5e-324), (3, None)]
    new_rows = [(4, -1.7976931348623157e308)]

    def publish(rows):
        publish_numeric_csv(
            create_local_table(spark, rows, "row_id long, x double"),
            f"{tmp_path}/table",
        )

    publish(old_rows)
    with pytest.raises(Stopped), fail_before_publishing("table"):
        publish(new_rows)
    assert_same_rows(
        read_published_csv(spark, f"{tmp_path}/table"), old_rows, tolerance=0
    )
    publish(new_rows)
    assert_same_rows(
        read_published_csv(spark, f"{tmp_path}/table"), new_rows, tolerance=0
    )


def test_rerun_resumes_from_cleaned_tables_unless_input_changed(spark, tmp_path):
    rows = [
        (
            row_id,
            f"shop {row_id % 4}",
            None if row_id % 7 == 0 else row_id % 4 * 2.0,
            row_id % 4 * 10.0,
        )
        for row_id in range(60)
    ]
    train_df = create_local_table(
        spark, rows, "row_id long, shop string, area double, sales double"
    )

    def submit(test_df):
        options = {"recipe": SMALL_RECIPE, "target": "sales", "identifiers": ["shop"]}
        return submit_tables(
            train_df, test_df.drop("sales"), str(tmp_path), "linreg", **options
        ).predictions("test")

    with pytest.raises(Stopped), fail_before_publishing("linreg"):
        submit(train_df)
    assert_same_rows(submit(train_df), train_df.drop("area"))
    assert len(Versions(spark, f"{tmp_path}/cleaned").published()) == 1
    assert submit(train_df.where("row_id < 20")).count() == 20


def test_schema_errors_name_missing_and_non_numeric_columns(
    spark, tiny_dir, numeric, tmp_path
):
    train_df, test_df = numeric
    with pytest.raises(ValueError, match=PRICE):
        clean_table(
            read_table(spark, tiny_dir, "shelf_train").drop(PRICE), str(tmp_path)
        )
    with pytest.raises(ValueError, match=f"train table lacks .*{OUTLET}$"):
        Trainer(train_df.drop(OUTLET), test_df)
    with pytest.raises(ValueError, match=f"test table lacks .*{PRICE}"):
        Trainer(train_df, test_df.drop(PRICE))
    with pytest.raises(ValueError, match=f"non-numeric .*{WEIGHT}"):
        Trainer(train_df.withColumn(WEIGHT, lit("heavy")), test_df)
    with pytest.raises(ValueError, match=f"to score lacks .*{WEIGHT}"):
        Trainer(train_df).fit().score(test_df.drop(WEIGHT))


def test_trainer_rejects_invalid_refit_and_tune_calls(numeric):
    with pytest.raises(RuntimeError, match="tune"):
        Trainer(*numeric).refit()
    with pytest.raises(ValueError, match="no setting depth"):
        Trainer(*numeric).tune({"depth": [1]})
    with pytest.raises(ValueError, match="Cannot make 10 folds"):
        Trainer(*numeric).tune(validation_share=0.01)


@pytest.mark.parametrize("family", FAMILIES)
def test_predictions_are_unchanged_after_save_and_load(
    spark, numeric, tmp_path, family
):
    train_df, test_df = numeric
    predictor = Trainer(train_df, model=family).fit(FAST_MODEL_SETTINGS.get(family))
    predictor.save(spark, str(tmp_path))
    assert_same_rows(
        Predictor.load(spark, str(tmp_path)).score(test_df.repartition(3)),
        predictor.score(test_df),
        tolerance=0,
    )
