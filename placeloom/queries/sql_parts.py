"""DuckDB SQL fragments shared by the queries' reference SQL statements.

Each fragment expresses its definition as directly as possible, using recursion and correlated
subqueries, and is deliberately independent of the library's own logic.
"""

from collections.abc import Sequence

SETTLEMENT_ROOTS = ("Q515", "Q3957", "Q532", "Q262166")
CZECH_LEVELS = (
    "(VALUES (1, 'Q38911'), (2, 'Q548611'), (3, 'Q5153984')) levels(level_no, class_id)"
)
DOUBLE_COLUMNS = ("latitude", "longitude", "elevation_m", "area_km2")
INTEGER_COLUMNS = ("population", "founded_year")

LATEST_RECORDS = """(
    SELECT * FROM place_records QUALIFY export_date = max(export_date) OVER (PARTITION BY iso_code)
)"""
GEOLOCATED_RECORDS = f"""(
    SELECT * FROM {LATEST_RECORDS} WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)"""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def listed(values: Sequence[str]) -> str:
    """Format strings as comma-separated SQL literals for an ``IN`` clause or a list literal."""
    return ", ".join(f"'{value}'" for value in values)


def number(value: str) -> str:
    """Parse a string as a finite double, or null if invalid."""
    parsed = f"TRY_CAST(trim({value}) AS DOUBLE)"
    is_decimal = f"regexp_full_match({value}, ' *{_DECIMAL} *')"
    return f"(CASE WHEN {is_decimal} AND isfinite({parsed}) THEN {parsed} END)"


def integer(value: str) -> str:
    """Parse a string as a number and truncate it toward zero."""
    return f"TRY_CAST(trunc({number(value)}) AS BIGINT)"


def year(value: str) -> str:
    """Extract the first four consecutive digits as an integer year."""
    return f"TRY_CAST(regexp_extract({value}, '[0-9]{{4}}') AS INTEGER)"


def url(value: str) -> str:
    """Keep a string that starts with a URL scheme and authority, otherwise return null."""
    has_scheme = f"regexp_matches({value}, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]')"
    return f"(CASE WHEN {has_scheme} THEN {value} END)"


def text(value: str) -> str:
    """Convert an empty string to null."""
    return f"nullif({value}, '')"


def point(value: str) -> str:
    """Parse a WKT point literal into a struct of ``lat`` and ``lon``."""
    lon, lat = (
        number(rf"regexp_extract({value}, '^Point\(([^ ]*) ([^ ]*)\)$', {group})")
        for group in (1, 2)
    )
    has_lat_lon = f"{lat} IS NOT NULL AND {lon} IS NOT NULL"
    return f"(CASE WHEN {has_lat_lon} THEN {{'lat': {lat}, 'lon': {lon}}} END)"


def short_id(value: str) -> str:
    """Extract the first entity id from a string, falling back to the whole string."""
    return f"coalesce(nullif(regexp_extract({value}, 'Q[0-9]+'), ''), {value})"


def present(column: str, table: str = "") -> str:
    """Convert a record column's missing values (empty strings, non-finite doubles) to null."""
    column_ref = f"{table}.{column}" if table else column
    if column in DOUBLE_COLUMNS:
        return f"(CASE WHEN isfinite({column_ref}) THEN {column_ref} END)"
    return column_ref if column in INTEGER_COLUMNS else text(column_ref)


def label(entity: str, *languages: str) -> str:
    """Look up an entity's label in the first available language, falling back to its id."""
    subqueries = [
        f"(SELECT min(n.label) FROM entity_labels n"
        f" WHERE n.id = {entity} AND n.lang = {language} AND n.label <> '')"
        for language in (tag if "." in tag else f"'{tag}'" for tag in languages)
    ]
    return f"coalesce({', '.join(subqueries)}, {entity})"


def min_value(
    entity: str, property_id: str, value: str, condition: str = "true"
) -> str:
    """Select the minimum ``value``, an expression over ``f.o``, for an entity and property."""
    where_clause = f"f.s = {entity} AND f.p = '{property_id}' AND {condition}"
    return f"(SELECT min({value}) FROM triples f WHERE {where_clause})"


def entities_with(property_id: str, *objects: str) -> str:
    """Select the distinct entities ``s`` that have any of the given values for a property."""
    return f"(SELECT DISTINCT s FROM triples WHERE p = '{property_id}' AND o IN ({listed(objects)}))"


def ids(*values: str) -> str:
    """Build an inline table of entity ids with a single column ``s``."""
    return f"(SELECT unnest([{listed(values)}]) AS s)"


def below(property_id: str, roots_sql: str) -> str:
    """Select the descendants of the roots, including the roots themselves, along a property.

    ``roots_sql`` is a table with a column ``s``. Each result row holds a ``node``, the root
    ``top`` that it reaches, and the shortest path length ``hops``.
    """
    return f"""(
        WITH RECURSIVE walk(node, top, hops) USING KEY (node, top) AS (
            SELECT s, s, 0 FROM {roots_sql}
            UNION ALL
            SELECT DISTINCT e.s, w.top, w.hops + 1
            FROM walk w JOIN triples e ON e.p = '{property_id}' AND e.o = w.node
            WHERE NOT EXISTS (SELECT 1 FROM recurring.walk k WHERE k.node = e.s AND k.top = w.top)
        )
        SELECT * FROM walk
    )"""


def typed_entities(roots: Sequence[str] = SETTLEMENT_ROOTS) -> str:
    """Pair each entity ``s`` with every ``root_id`` it is a direct or indirect instance of."""
    return f"""(
        SELECT t.s, c.top AS root_id, min(c.hops) = 0 AS is_direct
        FROM triples t JOIN {below("P279", ids(*roots))} c ON t.p = 'P31' AND t.o = c.node
        GROUP BY ALL
    )"""


def settlements(country: str | None, roots: Sequence[str] = SETTLEMENT_ROOTS) -> str:
    """Select settlements ``s`` with their first matching ``root_id``, excluding former ones."""
    in_country = f"s IN {entities_with('P17', country)}" if country else "true"
    return f"""(
        SELECT s, arg_min(root_id, list_position([{listed(roots)}], root_id)) AS root_id
        FROM {typed_entities(roots)}
        WHERE {in_country} AND s NOT IN {entities_with("P31", "Q19730508")}
        GROUP BY s
    )"""


CZECH_REGIONS = f"(SELECT s FROM {entities_with('P31', 'Q38911')} WHERE s IN {entities_with('P17', 'Q213')})"


def edited_graph(condition: str = "true") -> str:
    """Apply the edits matching ``condition`` and select each remaining fact and its latest edit."""
    return f"""(
        SELECT s, p, o, change_id, changed_at
        FROM (SELECT DISTINCT * FROM triples)
        FULL JOIN (
            SELECT * FROM graph_changes
            WHERE change_kind IN ('add', 'remove') AND {condition}
            QUALIFY row_number() OVER (
                PARTITION BY s, p, o ORDER BY changed_at DESC, change_id DESC) = 1
        ) USING (s, p, o)
        WHERE change_kind IS DISTINCT FROM 'remove'
    )"""


def edited_labels(condition: str = "true") -> str:
    """Select the labels after applying the edits matching ``condition``."""
    return f"""(
        SELECT id, lang, CASE WHEN e.change_kind IS NULL THEN old.label
                              WHEN e.change_kind = 'set' THEN e.label END AS label
        FROM entity_labels old FULL JOIN (
            SELECT * FROM label_changes WHERE change_kind IN ('set', 'remove') AND {condition}
            QUALIFY row_number() OVER (
                PARTITION BY id, lang ORDER BY changed_at DESC, change_id DESC) = 1
        ) e USING (id, lang)
    )"""


def distance(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    return f"""(2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))))"""
