"""Fit a model in a separate Spark session with a given core count and write its predicted probabilities."""

import sys

from tests.support import FAST_BOOSTING_SETTINGS
from tonevol.operators.boosting import predict_direction, train_classifier
from tonevol.runtime import create_session


def main(cores: str, output_dir: str) -> None:
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": cores,
    }
    spark = create_session(
        "tonevol-fit", {**parallelism_conf, "spark.ui.enabled": "false"}
    )
    df = spark.range(50_000).selectExpr(
        "id",
        "string(id % 100) AS ticker",
        "date_from_unix_date(int(id div 100)) AS date",
        "sin(id) AS vix",
        "cos(3 * id) AS returns",
        "int(sin(id) * cos(3 * id) > sin(7 * id)) AS vol_up",
    )
    predict_direction(
        train_classifier(df, ["vix", "returns"], FAST_BOOSTING_SETTINGS), df
    ).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
