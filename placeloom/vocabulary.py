"""Well-known property and class IDs in the graph."""

# Properties that link one entity to another.
HEAD_OF_GOVERNMENT = "P6"
COUNTRY = "P17"
INSTANCE_OF = "P31"
LOCATED_IN = "P131"
SUBCLASS_OF = "P279"
TIME_ZONE = "P421"
HERITAGE_GRADE = "P1435"

# Properties with literal values.
FLAG = "P41"
COAT_OF_ARMS = "P94"
POSTAL_CODE = "P281"
SUBDIVISION_CODE = "P300"
INCEPTION = "P571"
NUTS_CODE = "P605"
GRID_REFERENCE = "P613"
COORDINATES = "P625"
WEBSITE = "P856"
POPULATION = "P1082"
ELEVATION = "P2044"
AREA = "P2046"
TOPOGRAPHIC_ID = "P3120"

URL_PROPERTIES = (WEBSITE, FLAG, COAT_OF_ARMS)

# Classes.
CITY = "Q515"
VILLAGE = "Q532"
TOWN = "Q3957"
HAMLET = "Q5084"
COMMUNITY = "Q15284"
MUNICIPALITY = "Q262166"
CIVIL_PARISH = "Q1115575"
BOROUGH = "Q5195043"
DISSOLVED_PLACE = "Q19730508"
SOVEREIGN_COUNTRY = "Q58000010"

# Pseudo-properties that a spec uses to select the entity's own ID or label.
SUBJECT = "SUBJECT"
LABEL = "rdfs:label"

# The language used when an entity has no label in the requested language.
FALLBACK_LANGUAGE = "en"

ENTITY_ID_PATTERN = "Q[0-9]+"
PROPERTY_ID_PATTERN = "P[0-9]+"
