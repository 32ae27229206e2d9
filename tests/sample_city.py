"""Sample tables for a small city, with many edge cases. All names, locations and malformed strings are synthetic."""

import datetime
import hashlib
import json
import math
import random

from cityshade.schemas import DATASET_FIELDS, DAY_COUNT_COLUMNS

START = datetime.datetime(2024, 1, 1)
BOM = "\N{BYTE ORDER MARK}"

GENUS_VIGOURS = [
    ("Acerula", 0.5),
    (" ACERULA ", 0.5),
    ("Tiliana", 1.0),
    ("Ulmex", 2.0),
    ("", 1),
    (None, 1),
]

EDGE_CASE_LABELS = [
    None,
    "",
    "7",
    "07",
    "007",
    " 5",
    "paris 5e arrdt",
    "PARIS 21E ARRDT",
    "PARIS 5E ARRDT\n",
    "75005",
    "٥",
]
EDGE_CASE_POSTCODES = [
    None,
    "",
    "75116",
    " 75012",
    "75012.0",
    "750129",
    "7501",
    "93400",
]
EDGE_CASE_CODES = [
    None,
    "",
    "17",
    "7501",
    "inf",
    "NaN",
    "075017",
    "7.50179e4",
    "+75020.9",
    "1e400",
]
EDGE_CASE_CODES += [" 75017\t", "\xa075003\N{EM SPACE}"]
EDGE_CASE_POSITIONS = [
    (None, None),
    (2.35, None),
    (0.0, 0.0),
    (48.85, 2.35),
    (math.nan, 48.85),
    (2.35, math.inf),
]
EDGE_CASE_SHAPES = [
    None,
    "",
    "à relever",
    "POLYGON EMPTY",
    "POINT Z (1 2 3)",
    "POINT (1 2 3)",
    "POINT (1 2, 3 4)",
    "POINT (1e999 2)",
    "point(+1. .5)",
    "POINT (1e-7 -1.25E+21)",
    "POINT (2e23 12345678.125)",
    "LINESTRING (0 0)",
    "LINESTRING (0 0, 10 100)",
    "MULTIPOINT (1 2, 3 4)",
    "MultiPoint((1 2), 3 4)",
    "MULTILINESTRING ((0 0, 1 1), (2 2, 3 3))",
    "POLYGON ((0 0, 4 0, 4 4, 0 4))",
    "POLYGON ((0 0, 4 0, 0 0))",
    "POLYGON (0 0, 4 0, 4 4, 0 0)",
    "POLYGON ((0 0, 4 0, 4 4, 0 0)) x",
    " polygon\n( ( 0 0 ,4\t0,4  4 , 0.0 0 ) , (1 0.5,3 0.5,3 2,1 0.5) ) ",
    "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0), (1 0.5, 3 0.5, 3 2, 1 0.5)), ((5 5, 6 5, 6 6, 5 5)))",
    "GEOMETRYCOLLECTION (POINT (1 2))",
    '{"type": "Point", "coordinates": [2.35, 48.85], "bbox": [0, 0, 1, 1]}',
    '{"type": "Point", "coordinates": ["2.35", 48.85]}',
    '{"type": "Point", "coordinates": "[2.35, 48.85]"}',
    '{"type": "Point", "coordinates": [1, 2]} x',
    '{"type": "Polygon", "coordinates": []}',
    '{"type": "MultiPolygon", "coordinates": [[]]}',
    '{"type": "MultiPoint", "coordinates": [[1, 2]]}',
    '{"type": "MultiLineString", "coordinates": [[[1, 2], [3, 4]]]}',
    '{"coordinates": [[[0, 0], [4, 0], [4, 4]]], "type": "Polygon"}',
    '{"type": "Polygon", "coordinates": [[[0, 0], [4, NaN], [4, 4]]]}',
    '{"type": "Feature", "geometry": {"type": "Point", "coordinates": [1, 2]}}',
    "0 0, 4 0, 4 4",
    ", 0 0,, 4 0 , ,4 4, ",
    "0 0, 1 1",
    "0 0, 1 1, 0 0",
    "0 0 0, 4 0 0, 4 4 0",
]


def place(east, north):
    """Convert offsets in metres from the city's south-west corner to approximate longitude and latitude."""
    return [round(2.35 + east / 73_400, 7), round(48.85 + north / 111_200, 7)]


def ring(*vertices):
    return [place(*vertex) for vertex in (*vertices, vertices[0])]


def rectangle(west, south, width, height):
    return ring(
        (west, south),
        (west + width, south),
        (west + width, south + height),
        (west, south + height),
    )


def random_ring(rng, east, north, radius, n_vertices):
    polar = [
        (radius * rng.uniform(0.6, 1), 2 * math.pi * i / n_vertices)
        for i in range(n_vertices)
    ]
    return ring(
        *(
            (east + r * math.cos(angle), north + r * math.sin(angle))
            for r, angle in polar
        )
    )


def edge_case_coordinates():
    a = rectangle(100, 100, 80, 60)
    hole = rectangle(120, 120, 20, 20)
    b = rectangle(300, 100, 30, 30)
    values = [
        a,
        [a[:-1]],
        [a[::-1]],
        [a, hole],
        [hole, a],
        [a, b],
        [a, a],
        [[a, hole], [b]],
        [[a], [hole]],
        [[a, hole], [rectangle(125, 125, 5, 5)]],
        [[a], [rectangle(180, 100, 20, 60)]],
        [[a], []],
        [a, [[0, "a"], [1, 0], [1, 1]]],
        [a, 5],
        [a, None],
        [a, json.dumps(b)],
        [[], a],
        [[2.35, 48.85], a],
        [a, [{"x": "]"}, [1, 2]]],
        [a[:2], b],
        [a[:2]],
        a[0],
        [[[*point, 41.5] for point in b]],
        [[list(map(str, point)) for point in b]],
        [[point[::-1] for point in b]],
        [[*b[:2], [math.nan, 48.85], *b[2:]]],
        [[*b[:2], [True, 48.85], None, *b[2:]]],
        [[[2, 90], [3, 48], [2, 48]]],
        [[a[0], *a, a[0]]],
        [ring((500, 0), (500, 10), (500, 30))],
        [ring((600, 0), (640, 40), (640, 0), (600, 40))],
        [ring((700, 0), (740, 0), (780, 10), (740, 0), (740, 40))],
        [ring((800, 0), (840, 0), (820, 20), (840, 40), (800, 40), (820, 20))],
        [ring((900, 0), (900.4, 0), (900.4, 0.3), (900.2, 0.5), (900, 0.3))],
        [ring((950, 0), (970, 0.1), (990, 0), (990, 0.4), (950, 0.4))],
        [],
        [[]],
        {},
        "text",
    ]
    valid = json.dumps([b])
    malformed = [
        None,
        "",
        valid[:-25],
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid[1:-1]},{valid[1:-1]}",
    ]
    return [*map(json.dumps, values), *malformed]


def make_envelope(dataset, record_key, day=0):
    timestamp = (START + datetime.timedelta(days=day)).isoformat() + "Z"
    recordid = hashlib.sha1(f"{dataset}{record_key}".encode()).hexdigest()
    return {"recordid": recordid, "datasetid": dataset, "record_timestamp": timestamp}


def shuffle_with_duplicates(rng, rows):
    """Return the rows in random order, duplicating a sample and repeating the first row to create skew."""
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def random_district_code(rng, edge_cases):
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.2
        else str(75000 + rng.randint(1, 19))
    )


def position(rng):
    draw = rng.random()
    if draw < 0.03:
        lon, lat = rng.choice(EDGE_CASE_POSITIONS)
    elif draw < 0.15:
        lon, lat = place(130, 110)
    elif draw < 0.4:
        lon, lat = place(rng.uniform(400, 640), rng.uniform(400, 560))
    else:
        lon, lat = place(rng.uniform(-100, 2100), rng.uniform(-100, 1300))
    return {"lon": lon, "lat": lat}


def districts():
    rows = []
    for district in (*range(1, 20), 21):
        west = (district - 1) % 5 * 400
        south = (district - 1) // 5 * 300
        boundary = rectangle(west, south, 400, 300)
        geometry_overrides = {
            2: boundary,
            3: [boundary[:-1]],
            4: [boundary[:2]],
            7: [boundary, rectangle(west + 50, south + 120, 100, 100)],
            8: [[boundary], [rectangle(0, 0, 150, 150)]],
        }
        name = [None, "hôtel-de-ville l'éLYSÉE 2e", ' pré "d’en haut",\nbas ', ""][
            district % 4
        ]
        area = {5: None, 6: 0.0, 9: math.nan}.get(district, 120_000.0 + district)
        coordinates = json.dumps(geometry_overrides.get(district, [boundary]))
        rows.append(
            make_envelope("arrondissements", district)
            | {"c_ar": district, "l_aroff": name, "surface": area}
            | {"geom_type": "Polygon", "geom_coordinates": coordinates}
        )
    return rows


def trees(rng):
    avenue = [place(-3000 + 9.5 * step, -500) for step in range(450)]
    outliers = [
        place(rng.gauss(x, 200), rng.gauss(y, 200))
        for x, y in [(9e4, 5e4), (-4e5, -3e5)] * 40
    ]
    vertices = rectangle(120, 120, 20, 20) + rectangle(400, 300, 400, 300)
    points = [position(rng) for _ in range(1500)] + [
        {"lon": x, "lat": y} for x, y in avenue + outliers + vertices
    ]
    rows = []
    for i, point in enumerate(points):
        district = rng.randint(1, 19)
        girth = rng.randint(10, 300)
        genus, height_factor = rng.choice(GENUS_VIGOURS)
        label = f"PARIS {district}{'ER' if district == 1 else 'E'} ARRDT"
        rows.append(
            point
            | {
                "idbase": i * 7 - 50,
                "arrondissement": (
                    rng.choice(EDGE_CASE_LABELS) if rng.random() < 0.1 else label
                ),
                "adresse": rng.choice(
                    [None, "", 'rue "A"; 1, bis', f"allée {rng.randint(1, 200)}"]
                ),
                "genre": genus,
                "circonferenceencm": rng.choice([girth] * 30 + [0, None, 5000]),
                "hauteurenm": rng.choice(
                    [round(height_factor * math.sqrt(girth))] * 20 + [0, None, 700]
                ),
                "stadedeveloppement": rng.choice(
                    [None, "Jeune" if girth < 100 else "Adulte"]
                ),
            }
        )
    return shuffle_with_duplicates(rng, rows)


def green_spaces(rng):
    def random_point():
        return rng.uniform(0, 2000), rng.uniform(200, 1300)

    def unordered_ring(east, north):
        return ring(
            *((east + rng.uniform(0, 70), north + rng.uniform(0, 70)) for _ in range(7))
        )

    polygons = [
        [random_ring(rng, *random_point(), rng.uniform(5, 60), rng.randint(3, 40))]
        for _ in range(90)
    ]
    polygons += [
        [unordered_ring(*point), unordered_ring(*point)][: 1 + i % 2]
        for i, point in enumerate(random_point() for _ in range(12))
    ]
    polygons += [[random_ring(rng, 500, 480, 25, 9)] for _ in range(12)] + [
        [rectangle(1500, 900, 40, 40)]
    ] * 4
    polygons += [
        [random_ring(rng, -1500, 2000, 600, 8), rectangle(-1500, 2000, 200, 200)],
        [random_ring(rng, 3000, 0, 90, 300)],
    ]
    polygons += [[rectangle(-1650, 1850, 10, 10)], [rectangle(-1405, 2095, 10, 10)]]
    polygons += [[rectangle(4000, 0, 300, 1)], [rectangle(4150, -150, 1, 300)]]
    rows = [
        make_envelope("green_spaces", i, rng.randint(0, 3))
        | {
            "nsq_espace_vert": rng.choice([i] * 8 + [None, 3, i // 2]),
            "nom_ev": rng.choice([None, f"Jardin {i}"]),
            "type_espace": rng.choice(
                [None, "", "Square", " SQUARE ", "Cimetière", "ALL"]
            ),
            "adresse_codepostal": (
                "75007"
                if 102 <= i < 114
                else random_district_code(rng, EDGE_CASE_POSTCODES)
            ),
            "surface_totale_reelle": rng.choice(
                [None, -1.0, math.nan, math.inf, 400.0, 2500.0]
            ),
            "geom_type": "Polygon",
            "geom_coordinates": coordinates,
        }
        for i, coordinates in enumerate(
            [*map(json.dumps, polygons), *edge_case_coordinates()]
        )
    ]
    return shuffle_with_duplicates(rng, rows)


def cooling_spaces(rng):
    flags = ["Oui", " OUI ", "Non", "non", "", None, "oui\t"]
    rows = [
        make_envelope("cooling_spaces", i, rng.randint(0, 40))
        | position(rng)
        | {
            "identifiant": rng.choice([None, 1, 1, 1, i // 3, i // 3, i, i, i]),
            "nsq_espace_vert": rng.choice(
                [None, 3, 9999, rng.randint(0, 160), rng.randint(0, 160)]
            ),
            "type_ilot": rng.choice(
                [None, "Fontaine", "Jardin ombragé", "JARDIN OMBRAGÉ"]
            ),
            "adresse": rng.choice(
                [None, "1 rue Basse\r\nau fond", ' 2, rue \\ "Haute" ']
            ),
            "arrondissement": (
                random_district_code(rng, EDGE_CASE_CODES) if i % 2 else "75002"
            ),
            "statut_ouverture": rng.choice(
                ["Ouvert", "ouvert ", "Ouvert", "Fermé", "", None]
            ),
            "ouvert_24h": rng.choice(flags),
            "canicule_ouverture": rng.choice(flags),
        }
        for i in range(150)
    ]
    return shuffle_with_duplicates(rng, rows)


def air_quality():
    counts = [
        (5, 281, 55, 24, 0, 0),
        (0,) * 6,
        (None,) * 6,
        (2, 1, 0, 0, 0, 0),
        (None, 9, 0, 0, 0, 0),
        (0, 0, 0, 9, 0, 0),
        (0, 0, 0, 1, 1, 0),
        (3, -3, 0, 0, 0, 0),
    ]
    years = [2015, 2016, 2017, 2018, 2019, 2020, 2020, None]
    return [
        make_envelope("air_quality", i)
        | {"annee": year}
        | dict(zip(DAY_COUNT_COLUMNS, day_counts))
        for i, (year, day_counts) in enumerate(zip(years, counts))
    ]


def make_air_daily(rng):
    rows = []
    for zone, first_day in enumerate([-20, -20, 150, 150, 150, 200]):
        for day in range(first_day, first_day + 60):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                rows.append(
                    {
                        "code_zone": zone,
                        "date_ech": (START + datetime.timedelta(days=day)).date(),
                        "date_dif": START
                        + datetime.timedelta(days=day + rng.choice([1, 1, 30])),
                        "code_postal": rng.choice(
                            [f"7500{zone % 3 + 1}"] * 12 + EDGE_CASE_POSTCODES
                        ),
                        "indice": rng.choice(
                            [None, 0, 7, 1, 2, 3, 4, 4, 4, 4, 5, 5, 6]
                        ),
                    }
                )
    return shuffle_with_duplicates(rng, rows)


def shapes():
    def make_row(batch_id, shape_id, name="a", district="75001", geom="POINT (1 2)"):
        return {
            "batch_id": batch_id,
            "shape_id": shape_id,
            "arrondissement": district,
            "nom": name,
            "geom": geom,
        }

    return [
        *(
            make_row(1, 100 + i, ["", " b ", None][i % 3], " 075017", geom)
            for i, geom in enumerate(EDGE_CASE_SHAPES)
        ),
        *(make_row(2, 1), make_row(2, None)),
        *(make_row(3, 2), make_row(3, 2)),
        *(make_row(4, 3, "é" * 256), make_row(4, 4)),
        *(make_row(5, 1), make_row(5, 5)),
        *(
            make_row(6, 6, "é" * 255),
            make_row(6, None, district="17"),
            make_row(6, 6, geom="junk"),
            make_row(6, 100),
        ),
        make_row(7, 6),
    ]


class FakePortal:
    """Builds fetch runs, API response pages and CSV export lines for synthetic downloads."""

    def __init__(self):
        self.runs, self.pages, self.lines = [], [], []

    def run(self, dataset, feed_id, nhits, day=None):
        self.dataset, self.run_id = dataset, len(self.runs) + 1
        started_at = START + datetime.timedelta(
            days=self.run_id if day is None else day
        )
        run = {"run_id": self.run_id, "feed_id": feed_id, "datasetid": dataset}
        self.runs.append(
            run | {"started_at": started_at, "nhits": nhits, "page_size": 10}
        )
        return self

    def response(self, offset, body, status=200):
        fetched_at = START + datetime.timedelta(minutes=len(self.pages) * 37 % 50)
        page = {
            "page_id": len(self.pages),
            "run_id": self.run_id,
            "page_start": offset,
            "fetched_at": fetched_at,
        }
        self.pages.append(page | {"http_status": status, "body": body})
        return self

    def paged(self, rows, offsets=None):
        for offset in offsets or range(0, len(rows), 10):
            page = rows[offset : offset + 10]
            records = [
                make_envelope(self.dataset, row, self.run_id % 3) | {"fields": row}
                for row in page
            ]
            self.response(
                offset,
                json.dumps(
                    {"nhits": len(rows), "records": records}, indent=offset or None
                ),
            )
        return self

    def export(self, *texts):
        lines = [
            {"run_id": self.run_id, "line_no": i, "line_text": text}
            for i, text in enumerate(texts)
        ]
        self.lines += [line for line in lines if line["line_text"] is not None]
        return self

    def exported(self, rows, columns, *extra_lines):
        def format_csv_field(value):
            text = (
                ""
                if value is None
                else value if type(value) is str else json.dumps(value)
            )
            return (
                '"' + text.replace('"', '""') + '"' if set(text) & set('";\n') else text
            )

        lines = [
            ";".join(format_csv_field(row.get(name.strip())) for name in columns) + "\r"
            for row in rows
        ]
        return self.export(BOM + ";".join(columns), *lines, *extra_lines)


def portal_fields(rows, dataset):
    records = [
        {
            name: row[name]
            for name in DATASET_FIELDS[dataset]
            if row.get(name) is not None
        }
        for row in rows
    ]
    for record in records:
        try:
            record["geom"] = {
                "type": record.pop("geom_type"),
                "coordinates": json.loads(record.pop("geom_coordinates")),
            }
        except (KeyError, ValueError):
            continue
    return records


def make_downloads(tables):
    tree, green, cooling, air, district = (
        portal_fields(tables[f"raw_{name}"], name) for name in DATASET_FIELDS
    )
    tree_cols = list(DATASET_FIELDS["trees"])
    updated = (
        [row | {"hauteurenm": 33} for row in tree[5:12]]
        + tree[12:30]
        + [{"idbase": 10**12, "genre": "Nova"}]
    )
    nested = {"deep": {"er": {"still": {"most": [1]}}, "none": {}}, "text": "[1]"}
    mistyped = [
        {
            "idbase": "12",
            "circonferenceencm": "3000000000",
            "hauteurenm": 7.0,
            "lon": "1e0",
            "lat": "inf",
            "genre": "",
        },
        {
            "idbase": "+5",
            "arrondissement": 75005,
            "circonferenceencm": " 4",
            "hauteurenm": True,
            "lon": 2,
        },
        {"idbase": -50, "adresse": None, "Genre": "x", "extra": nested},
    ]
    malformed = [
        5,
        None,
        {"recordid": "r", "fields": "{}"},
        {"datasetid": "Odd set/1", "recordid": "r", "fields": [1]},
    ]
    green_cols = ["nsq_espace_vert", "adresse_codepostal", "geom"]
    invalid_geoms = [
        {"geom": {"coordinates": "1 2"}},
        {"geom": {"coordinates": None}},
        {"geom": 1},
    ]
    portal = FakePortal()
    portal.run("trees", 1, 25).paged(tree[:25]).paged(updated, [10])
    portal.run("trees", 1, 9001).paged(updated).exported(
        updated, tree_cols, "", "1;2", '1;"open', '1;a"b', ";" * 30
    )
    portal.run("trees", 1, 26, day=2).response(0, "<html>", 503).response(
        10, '{"records": ['
    ).paged(updated)
    portal.run("trees", 1, 40).paged(tree[:40], [10, 35])
    portal.run("trees", 2, 3).paged(mistyped)
    portal.run("trees", 2, 0).response(0, '{"records": []}')
    portal.run("trees", 2, None).exported(
        mistyped, [f" {name} " for name in reversed(tree_cols)]
    )
    portal.run("trees", 3, 10).paged(tree[40:50]).response(10, None, None).exported(
        tree[40:90], [*tree_cols, "idbase"]
    )
    portal.run("trees", 4, 4).response(0, '{"records": []} x').response(
        0, json.dumps({"records": malformed})
    )
    portal.run("trees", 5, 10**12).response(0, '{"records": []}', 500).response(
        0, '{"error": 1}'
    ).export('"open', "1")
    portal.run("trees", 6, 5).paged(tree[:30], [20]).export(None, "1;2")
    portal.run("trees", 7, 3).paged(mistyped)
    portal.run("green_spaces", 1, len(green)).paged(green)
    portal.run("green_spaces", 8, None).exported(green[:60], green_cols, "1;75001;[1]")
    portal.run("green_spaces", 9, 3).paged(invalid_geoms)
    portal.run("green_spaces", 9, 5, day=0).export("nom ev;geom", "a;b")
    portal.run("cooling_spaces", 10, 999).exported(
        cooling[:50], ["identifiant", "adresse", "arrondissement", "lon"]
    )
    portal.run("cooling_spaces", 11, 999).export("nom;Nom;;a.b", "w;x;y;z")
    portal.run("cooling_spaces", 11, 999).export(
        '"a.b";Nom; nom;', "1;+2;9223372036854775808"
    )
    portal.run("air_quality", 12, 6).paged(air[:6]).export("annee;ind_jour_qa_bonne")
    portal.run("arrondissements", 13, 21).paged(
        [*district, district[0] | {"c_ar": None}]
    )
    portal.run("fountains", 14, None).export("name", "a,b")
    return {
        "fetch_runs": portal.runs,
        "record_pages": portal.pages,
        "export_lines": portal.lines,
    }


def residents(rng):
    counts = [None, -1, 0, 1, 7, 20, 20, 3000]
    rows = [
        {
            "address_id": i,
            "code_postal": random_district_code(rng, EDGE_CASE_POSTCODES),
            "habitants": rng.choice(counts),
        }
        | position(rng)
        for i in range(600)
    ]
    return shuffle_with_duplicates(
        rng, [*rows, {"address_id": -1, "habitants": 5, "lon": 5.0, "lat": 45.0}]
    )


def make_land_cover(rng):
    cover_types = [
        "Bâtiment",
        " BÂTIMENT ",
        "Batiment",
        "Eau",
        "EAU",
        "Chaussée",
        "",
        None,
    ]
    polygons = [
        [random_ring(rng, rng.uniform(380, 480), rng.uniform(380, 430), 15, 5)]
        for _ in range(40)
    ]
    polygons += [
        [rectangle(-700, 0, 350, 320), rectangle(-600, 50, 30, 30)],
        [rectangle(300, 400, 300, 6)],
    ]
    polygons += [
        [ring((0, -300), (40, -260), (40, -300), (0, -260))],
        [rectangle(0, -500, 0.5, 0.5)],
        [[1, 2]],
    ]
    rows = [
        {
            "cover_id": i,
            "nature": rng.choice(cover_types),
            "geom_coordinates": json.dumps(polygon),
        }
        for i, polygon in enumerate(polygons + polygons[:5])
    ]
    return shuffle_with_duplicates(rng, [*rows, {"cover_id": -1, "nature": "Eau"}])


def build_tables(seed=0):
    """Return all tables by name, each as a list of row dictionaries. Null columns may be omitted."""
    rng = random.Random(seed)
    tables = {
        "raw_arrondissements": districts(),
        "raw_trees": trees(rng),
        "raw_green_spaces": green_spaces(rng),
        "raw_cooling_spaces": cooling_spaces(rng),
        "raw_air_quality": air_quality(),
        "raw_air_daily": make_air_daily(rng),
        "raw_shapes": shapes(),
        "raw_residents": residents(rng),
        "raw_land_cover": make_land_cover(rng),
    }
    return tables | make_downloads(tables)


def giants():
    """Build tables mixing county- and country-sized green spaces with ordinary ones, plus trees in and around them."""
    polygons = [
        [rectangle(-3e5, -2e5, 6e5, 4e5), rectangle(1000, 1000, 500, 500)],
        [ring((2.9e5, 0), (3.2e5, 500), (3.1e5, 2e4))],
        *([rectangle(west, 1200, 60, 40)] for west in (0, 30, 980, 1200, 3.05e5, 4e5)),
    ]
    green_space_rows = [
        make_envelope("green_spaces", i)
        | {"adresse_codepostal": "75001", "geom_coordinates": json.dumps(polygon)}
        for i, polygon in enumerate(polygons)
    ]
    points = [
        place(east, 1220)
        for east in (40, 1020, 1100, 1230, 2.95e5, 3.0503e5, 3.5e5, -2e5)
    ]
    tree_rows = [
        {"idbase": i, "lon": lon, "lat": lat} for i, (lon, lat) in enumerate(points)
    ]
    return {
        "raw_green_spaces": green_space_rows,
        "raw_trees": tree_rows,
        "raw_arrondissements": districts(),
    }
