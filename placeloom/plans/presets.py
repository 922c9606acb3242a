"""Preset specs for selected countries. Customize them with ``dataclasses.replace``."""

from dataclasses import replace

from placeloom import vocabulary as v
from placeloom.plans.spec import Country, Field, Level, Spec

ID = Field("entity_id", v.SUBJECT, required=True)
ENGLISH_NAME = Field("name_en", v.LABEL, language="en")
SETTLEMENT_TYPE = Field("settlement_type", v.INSTANCE_OF, required=True)
COORDINATES = Field(
    "coordinates", v.COORDINATES, ("latitude", "longitude"), required=True
)
OPTIONAL_COORDINATES = replace(COORDINATES, required=False)
POPULATION = Field("population", v.POPULATION, data_type="integer")
ELEVATION = Field("elevation", v.ELEVATION, ("elevation_m",), data_type="float")
AREA = Field("area", v.AREA, ("area_km2",), data_type="float")
POSTAL_CODE = Field("postal_code", v.POSTAL_CODE)
WEBSITE = Field("website", v.WEBSITE)
FOUNDED_YEAR = Field("inception", v.INCEPTION, ("founded_year",), data_type="year")
NUTS_CODE = Field("nuts_code", v.NUTS_CODE)
GRID_REFERENCE = Field("os_grid_ref", v.GRID_REFERENCE)

COMMON_FIELDS = (
    SETTLEMENT_TYPE,
    COORDINATES,
    POPULATION,
    ELEVATION,
    AREA,
    POSTAL_CODE,
    WEBSITE,
)
SETTLEMENT_CLASSES = (v.CITY, v.TOWN, v.VILLAGE, v.MUNICIPALITY)


def local_name_field(suffix: str) -> Field:
    """Build the required local-language name field, output as ``name_<suffix>``."""
    return Field("name", v.LABEL, (f"name_{suffix}",), required=True)


def build_levels(*classes: str | tuple[str, ...]) -> tuple[Level, ...]:
    """Build levels numbered from 1, largest first, from one class or tuple of classes each."""
    return tuple(
        Level(
            number,
            (level_classes,) if isinstance(level_classes, str) else level_classes,
        )
        for number, level_classes in enumerate(classes, start=1)
    )


# The Q-ids below are the graph ids of each country and of its administrative unit classes.
CZECHIA = Spec(
    Country("Q213", "cs", "Czechia", "CZ"),
    (ID, local_name_field("cs"), ENGLISH_NAME, *COMMON_FIELDS, FOUNDED_YEAR, NUTS_CODE),
    SETTLEMENT_CLASSES,
    build_levels("Q38911", "Q548611", "Q5153984"),
    output_name="cz_settlements.csv",
)
CZECH_TOWNS_BY_REGION = Spec(
    CZECHIA.country,
    (ID, local_name_field("cs"), OPTIONAL_COORDINATES, POPULATION),
    (v.CITY, v.TOWN),
    CZECHIA.levels[:2],
    batch_level=1,
    output_name="cz_towns.csv",
)
GERMANY = Spec(
    Country("Q183", "de", "Germany", "DE"),
    (ID, local_name_field("de"), ENGLISH_NAME, *COMMON_FIELDS),
    SETTLEMENT_CLASSES,
    build_levels("Q1221156", "Q22865", "Q106658"),
    output_name="de_settlements.csv",
)
POLAND = Spec(
    Country("Q36", "pl", "Poland", "PL"),
    (
        ID,
        local_name_field("pl"),
        ENGLISH_NAME,
        SETTLEMENT_TYPE,
        COORDINATES,
        POPULATION,
        AREA,
        POSTAL_CODE,
        WEBSITE,
    ),
    SETTLEMENT_CLASSES,
    build_levels("Q54935504", (), "Q13539802"),
    output_name="pl_settlements.csv",
)
SLOVAKIA = Spec(
    Country("Q214", "sk", "Slovakia", "SK"),
    (ID, local_name_field("sk"), ENGLISH_NAME, *COMMON_FIELDS),
    SETTLEMENT_CLASSES,
    build_levels("Q192283", "Q548611"),
    output_name="sk_settlements.csv",
)
UNITED_KINGDOM = Spec(
    Country("Q145", "en", "United Kingdom", "GB"),
    (
        ID,
        local_name_field("en"),
        *COMMON_FIELDS,
        FOUNDED_YEAR,
        GRID_REFERENCE,
        Field("timezone", v.TIME_ZONE),
    ),
    (v.CITY, v.TOWN, v.VILLAGE, v.CIVIL_PARISH, v.COMMUNITY),
    build_levels("Q3336843", ("Q48091", "Q180673"), ("Q349084", "Q3336843")),
    output_name="gb_settlements.csv",
)
BRITISH_TOWNS = Spec(
    UNITED_KINGDOM.country,
    (
        ID,
        local_name_field("en"),
        OPTIONAL_COORDINATES,
        POPULATION,
        Field("iso_3166_2_code", v.SUBDIVISION_CODE),
        Field("os_toid", v.TOPOGRAPHIC_ID),
    ),
    (v.CITY, v.TOWN, v.BOROUGH),
    output_name="gb_towns.csv",
)
ENGLAND = Spec(
    Country("Q21", "en", "England", "GB-ENG"),
    (
        ID,
        local_name_field("en"),
        *COMMON_FIELDS,
        GRID_REFERENCE,
        FOUNDED_YEAR,
        Field("heritage_status", v.HERITAGE_GRADE),
    ),
    (v.CITY, v.TOWN, v.VILLAGE, v.CIVIL_PARISH, v.HAMLET),
    build_levels("Q48091", ("Q180673", "Q349084"), (v.CIVIL_PARISH, "Q1187580")),
    output_name="england_settlements.csv",
)

PRESETS = {
    "czechia": CZECHIA,
    "czech_towns_by_region": CZECH_TOWNS_BY_REGION,
    "germany": GERMANY,
    "poland": POLAND,
    "slovakia": SLOVAKIA,
    "united_kingdom": UNITED_KINGDOM,
    "british_towns": BRITISH_TOWNS,
    "england": ENGLAND,
}
