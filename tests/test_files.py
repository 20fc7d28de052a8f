import gzip
import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from buscadence import Settings
from buscadence.jobs.publish import load_bands, publish_bands
from buscadence.runtime import materialize, get_shared_dir
from buscadence.sources.bands import read_band_csv
from buscadence.sources.tables import create_local_df, write_parquet
from tests.support import assert_same_rows


def test_publish_preserves_text_and_types_and_overwrites_previous_release(
    spark, tmp_path
):
    # Synthetic strings that CSV writers and readers tend to corrupt.
    texts = [
        "a\r\nb",
        "\r",
        " a\t",
        "a\\",
        '\\"',
        '""',
        "#x",
        "a\x00b",
        "﻿x",
        "NA",
        "null",
        "01",
        "10.0",
        "São, Sé",
    ]
    rows = [(text, i, 0.1 * i + 1e-300) for i, text in enumerate(texts)] + [
        ("big", 2**62 + 1, -1e22)
    ]
    schema = "line_type string, band_id bigint, headway_s double"
    publish_bands(create_local_df(spark, [("old", 0, 0.0)], schema), str(tmp_path))
    publish_bands(
        create_local_df(
            spark, [*rows, ("", -1, math.nan), (None, None, math.inf)], schema
        ),
        str(tmp_path),
    )
    assert_same_rows(
        load_bands(spark, str(tmp_path)).collect(),
        [*rows, (None, -1, None), (None, None, None)],
        0,
    )
    for part_file in tmp_path.glob("bands/part-*"):
        assert gzip.decompress(part_file.read_bytes()).startswith(
            b"line_type,band_id,headway_s\n"
        )


def test_load_bands_raises_on_missing_release(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete release"):
        load_bands(spark, str(tmp_path))


def test_external_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b"\xef\xbb\xbfn_stops,note.v2,operating_area\r\n7.0,a,03\r\n7.5,,3\r\n"
    )
    assert read_band_csv(spark, str(tmp_path / "in.csv"), "bands").collect() == [
        (7, "a", "03"),
        (None, None, "3"),
    ]


def test_write_parquet_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    for target in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError, match="thesis.txt"):
            write_parquet(spark.range(1), str(target))
    assert (tmp_path / "thesis.txt").read_text() == "the only copy"


def write_corridor_files(output_dir, stops_by_corridor):
    for code, stops in stops_by_corridor.items():
        (output_dir / "stops" / f"cc={code}").mkdir(parents=True, exist_ok=True)
        (output_dir / "stops" / f"cc={code}" / "stops.json").write_text(
            json.dumps(stops, indent=1)
        )
    (output_dir / "corridors.json").write_text(
        json.dumps([{"cc": 1, "nc": " Eixo Sé "}, {"cc": 2, "nc": "Vazio"}])
    )
    return str(output_dir)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_settings_are_overridden_from_toml(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        "[city]\ncorridor_radius_m = 80\n[training.grids.ridge]\nalpha = [2.0]\n"
    )
    settings = Settings.from_toml(str(path))
    assert (settings.city.corridor_radius_m, settings.training.seed) == (80, 42)
    assert settings.training.grids == {"ridge": {"alpha": [2.0]}}
    path.write_text("[town]\n")
    with pytest.raises(ValueError, match="town"):
        Settings.from_toml(str(path))
