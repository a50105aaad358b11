import math

from tests.builders import (
    NOON,
    write_landing_file,
    polygon,
    rectangle,
    make_feature_row,
)
from tests.checking import sort_rows, to_sorted_rows
from wardcast.cli import main
from wardcast.plans.tiling import served_tile_table


def test_serves_tiles_for_extreme_zooms_and_out_of_bounds_viewports(spark, tmp_path):
    def run_cli(command: str, **folders: str) -> None:
        main(
            [
                command,
                *(f"--{option}={tmp_path / name}" for option, name in folders.items()),
            ],
            spark,
        )

    def request_tiles(name: str, *extents: tuple | None) -> list[tuple]:
        write_landing_file(
            tmp_path / name,
            "dashboard_views",
            [
                (view_id, NOON, extent, None, None, None)
                for view_id, extent in enumerate(extents)
            ],
        )
        run_cli("requested-tiles", source=name, features="features", target="tiles")
        return to_sorted_rows(
            served_tile_table(spark, f"{tmp_path}/tiles").read().drop("label_it")
        )

    # The first box touches the boundary of the tile south-east of the map center; the second stops just short of it.
    bounding_boxes = {
        "01": (-1, 0, 0, 1),
        "02": (-1, 1e-10, -1e-10, 1),
        "03": (179, 88, 180, 89),
    }
    uploads = [
        make_feature_row(int(code), code, polygon(rectangle(*bounds)))
        for code, bounds in bounding_boxes.items()
    ]
    write_landing_file(tmp_path / "uploads", "region_features", uploads)
    run_cli("load-features", source="uploads", features="features", quarantine="bad")

    invalid_extents = None, (1, 0, 0, 1), (0, 0, math.nan, 1), (None, 0, 1, 1)
    point_extents = (0, 0, 0, 0), (0, 0, 0, 0), (500, 95, 600, 99)
    assert request_tiles("points", *point_extents, *invalid_extents) == sort_rows(
        [(24, 2**23, 2**23, "01", 2), (24, 2**24 - 1, 0, "03", 1)]
    )

    center_tiles = [(2, x, y, "01", 1) for x in (1, 2) for y in (1, 2)]
    expected = sort_rows([*center_tiles, (2, 1, 1, "02", 1), (2, 3, 0, "03", 1)])
    assert (
        request_tiles("world", (-math.inf, -math.inf, math.inf, math.inf)) == expected
    )
