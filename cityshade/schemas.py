"""Input table schemas, as mappings of column name to SQL type, and the types of published text columns."""

from collections.abc import Mapping

# Length limit for published text columns.
MAX_TEXT_LENGTH = 255
TEXT_TYPE = f"varchar({MAX_TEXT_LENGTH})"

# These columns store geometry as text and have no length limit.
GEOMETRY_COLUMNS = ("geometry", "geom")

# The six air-quality levels, from best to worst.
AIR_LEVELS = (
    "bonne",
    "moyenne",
    "degradee",
    "mauvaise",
    "tres_mauvaise",
    "extremement_mauvaise",
)
DAY_COUNT_COLUMNS = tuple(f"ind_jour_qa_{level}" for level in AIR_LEVELS)

# Metadata fields that the open-data portal adds to every record.
ENVELOPE_FIELDS = {
    "recordid": "string",
    "datasetid": "string",
    "record_timestamp": "string",
}

DATASET_FIELDS = {
    "trees": {
        "idbase": "bigint",
        "domanialite": "string",
        "arrondissement": "string",
        "adresse": "string",
        "genre": "string",
        "espece": "string",
        "circonferenceencm": "int",
        "hauteurenm": "int",
        "stadedeveloppement": "string",
        "lon": "double",
        "lat": "double",
    },
    "green_spaces": {
        "nsq_espace_vert": "bigint",
        "nom_ev": "string",
        "type_espace": "string",
        "adresse_codepostal": "string",
        "surface_totale_reelle": "double",
        "geom_type": "string",
        "geom_coordinates": "string",
    },
    "cooling_spaces": {
        "identifiant": "bigint",
        "nsq_espace_vert": "bigint",
        "nom": "string",
        "type_ilot": "string",
        "adresse": "string",
        "arrondissement": "string",
        "statut_ouverture": "string",
        "ouvert_24h": "string",
        "canicule_ouverture": "string",
        "ouverture_estivale_nocturne": "string",
        "horaires_periode": "string",
        "lon": "double",
        "lat": "double",
    },
    "air_quality": {"annee": "int", **dict.fromkeys(DAY_COUNT_COLUMNS, "bigint")},
    "arrondissements": {
        "c_ar": "bigint",
        "l_aroff": "string",
        "surface": "double",
        "geom_type": "string",
        "geom_coordinates": "string",
    },
}

# The fields required to compute each dataset's indicator.
REQUIRED_FIELDS = {
    "trees": ("arrondissement",),
    "green_spaces": ("adresse_codepostal", "geom_coordinates"),
    "cooling_spaces": ("arrondissement",),
    "air_quality": ("annee", *DAY_COUNT_COLUMNS),
    "arrondissements": ("c_ar", "surface", "l_aroff", "geom_coordinates"),
}

TABLE_SCHEMAS = {
    "raw_trees": DATASET_FIELDS["trees"],
    "raw_green_spaces": ENVELOPE_FIELDS | DATASET_FIELDS["green_spaces"],
    "raw_cooling_spaces": ENVELOPE_FIELDS | DATASET_FIELDS["cooling_spaces"],
    "raw_air_quality": ENVELOPE_FIELDS | DATASET_FIELDS["air_quality"],
    "raw_arrondissements": ENVELOPE_FIELDS | DATASET_FIELDS["arrondissements"],
    "raw_air_daily": {
        "code_zone": "bigint",
        "date_ech": "date",
        "date_dif": "timestamp_ntz",
        "code_postal": "string",
        "indice": "int",
        "code_no2": "int",
        "code_o3": "int",
        "code_pm10": "int",
    },
    "raw_shapes": {
        "batch_id": "bigint",
        "shape_id": "bigint",
        "arrondissement": "string",
        "nom": "string",
        "geom": "string",
    },
    "raw_residents": {
        "address_id": "bigint",
        "code_postal": "string",
        "lon": "double",
        "lat": "double",
        "habitants": "int",
        "habitants_65_plus": "int",
    },
    "raw_land_cover": {
        "cover_id": "bigint",
        "nature": "string",
        "geom_type": "string",
        "geom_coordinates": "string",
    },
    "fetch_runs": {
        "run_id": "bigint",
        "feed_id": "bigint",
        "datasetid": "string",
        "started_at": "timestamp_ntz",
        "nhits": "bigint",
        "page_size": "int",
    },
    "record_pages": {
        "page_id": "bigint",
        "run_id": "bigint",
        "page_start": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "export_lines": {"run_id": "bigint", "line_no": "bigint", "line_text": "string"},
}


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column name to SQL type into a DDL schema string."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())
