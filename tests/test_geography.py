import random

import pyarrow as pa

from skyledger.analytics.queries import nearest_cities
from skyledger.operators import components
from tests.support import (
    assert_same_rows,
    run_reference_query,
    values,
    write_input_tables,
)


def test_nearest_cities_match_brute_force_at_any_density(spark, tmp_path):
    rng, coordinates = random.Random(4), []
    # A point, a street, a town, a region, the 180th meridian, a pole and the whole globe.
    areas = [
        (5, 5, 0),
        (5, 5, 1e-4),
        (5.2, 5, 0.02),
        (6, 6, 3),
        (-17, 180, 1),
        (89.5, 0, 1),
        (0, 0, 90),
    ]
    for lat, lon, spread in areas:
        coordinates += [
            (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
            for _ in range(60)
        ]
    rng.shuffle(coordinates)
    cities = [
        {
            "city": f"Place {i}",
            "country": "Any",
            "lat": lat,
            "lon": (lon + 180) % 360 - 180,
        }
        for i, (lat, lon) in enumerate([*coordinates, (float("nan"), 5)])
    ]
    data_dir = write_input_tables(tmp_path, cities=cities)

    assert_same_rows(
        nearest_cities(spark, data_dir).toArrow(),
        run_reference_query("nearest_cities", data_dir),
    )


def test_connected_components_match_reference_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "BLOCKS_MERGED_PER_PASS", 4)
    rng = random.Random(5)
    node_ids = rng.sample(range(-1000, 1000), 700)
    edges = [(i, i + rng.randrange(1, 50)) for i in range(640) if rng.random() < 0.8]
    edges += [(i, i + 20) for i in range(0, 640, 20)]
    component_by_node = {
        node_ids[endpoint]: {node_ids[endpoint]} for edge in edges for endpoint in edge
    }
    for a, b in edges:
        merged = component_by_node[node_ids[a]] | component_by_node[node_ids[b]]
        component_by_node.update(dict.fromkeys(merged, merged))
    edge_table = pa.Table.from_pylist(
        [{"block": a // 40, "a": node_ids[a], "b": node_ids[b]} for a, b in edges]
    )

    actual_df = components.connected_components(
        spark.createDataFrame(edge_table), blocks=16
    )

    assert values(actual_df, "node", "component") == sorted(
        (node, min(members)) for node, members in component_by_node.items()
    )
