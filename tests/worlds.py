"""Small random graphs with edits, and a pure-Python reference implementation of extraction."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from placeloom.plans import presets
from placeloom.plans.spec import Country, Field, Filters, Level, Spec
from placeloom.plans.timeline import GraphHistory
from placeloom.sources.tables import Graph
from tests.helpers import frame

START = datetime(2025, 6, 1, tzinfo=UTC)
LEVELS = (
    Level(1, ("Q91",)),
    Level(2, ("Q92", "Q91")),
    Level(3, ("Q93",), link="P361"),
    Level(4),
)
FIELDS = (
    presets.ID,
    presets.local_name_field("cs"),
    Field("name_de", "rdfs:label", language="de"),
    Field("kind", "P31"),
    presets.POPULATION,
)
SPECS = {
    "typed": Spec(Country("Q1", "cs"), FIELDS, ("Q80", "Q81"), LEVELS),
    "regional": Spec(
        Country("Q1", "cs"), FIELDS, (), LEVELS, Filters(2), batch_level=1
    ),
}


class RandomWorld:
    """A random place graph with cycles, multiple parents and edits that often revert each other.

    ``edits`` and ``renames`` hold unordered rows of ``graph_changes`` and ``label_changes``.
    """

    def __init__(self, seed: int, places: int = 40, edits: int = 400, hours: int = 60):
        rng = random.Random(seed)
        nodes = [f"N{n}" for n in range(places)]
        classes = [f"Q{n}" for n in range(80, 88)]
        objects_by_prop = {
            "P17": ["Q1", "Q1", "Q2"],
            "P31": [*classes, "Q91", "Q92", "Q93"] * 2 + ["Q19730508"],
            "P131": nodes,
            "P361": nodes[:8],
            "P279": classes,
            "P1082": [*"1234", "many"],
        }

        def random_triple() -> tuple:
            prop = rng.choices(list(objects_by_prop), [6, 8, 5, 2, 1, 5])[0]
            subject = rng.choice(classes if prop == "P279" else nodes)
            return subject, prop, rng.choice(objects_by_prop[prop])

        def random_label() -> tuple:
            entity = rng.choice(nodes + classes)
            label = rng.choice(["", *"ABCDEF"])
            return entity, rng.choice(["cs", "en", "de"]), label

        def random_edit(change_id: int, ops: list[str], payload: tuple) -> tuple:
            timestamp = START + timedelta(hours=rng.randrange(hours))
            return change_id, timestamp, timestamp, rng.choice(ops), *payload

        self.triples = [random_triple() for _ in range(7 * places)]
        self.labels = list(
            {
                row[:2]: row for row in (random_label() for _ in range(3 * places))
            }.values()
        )
        edit_targets = rng.sample(self.triples, edits // 4) + [
            random_triple() for _ in range(edits // 4)
        ]
        ops = ["add", "remove"] * 5 + ["note"]
        self.edits = [
            random_edit(n, ops, rng.choice(edit_targets)) for n in range(edits)
        ]
        self.edits += self.edits[::9]
        ops = ["set", "set", "remove", "alias"]
        self.renames = [random_edit(n, ops, random_label()) for n in range(edits // 2)]

    def history(self, spark: SparkSession) -> GraphHistory:
        triples = frame(spark, self.triples, "triples")
        graph = Graph(triples, frame(spark, self.labels, "entity_labels"))
        changes = frame(spark, self.edits, "graph_changes")
        return GraphHistory(graph, changes, frame(spark, self.renames, "label_changes"))


def facts_after(triples, edits) -> set[tuple]:
    current_triples = set(triples)
    for *_, op, s, p, o in sorted(edits, key=lambda edit: (edit[1], edit[0])):
        if op in ("add", "remove"):
            (current_triples.add if op == "add" else current_triples.discard)((s, p, o))
    return current_triples


def apply_renames(labels, renames) -> dict[tuple, str | None]:
    current_labels = {(entity, lang): label for entity, lang, label in labels}
    for *_, op, entity, lang, label in sorted(
        renames, key=lambda edit: (edit[1], edit[0])
    ):
        if op in ("set", "remove"):
            current_labels[entity, lang] = label if op == "set" else None
    return current_labels


class ReferenceGraph:
    """An in-memory snapshot of triples and labels, used to compute expected results."""

    def __init__(self, triples: set[tuple], labels: dict[tuple, str | None]):
        self.values = defaultdict(set)
        self.labels = labels
        self.subjects = {s for s, _, _ in triples}
        for s, p, o in triples:
            self.values[s, p].add(o)

    def above(self, start: str, prop: str) -> dict[str, int]:
        hops, queue = {start: 0}, [start]
        for node in queue:
            for parent in self.values[node, prop] - hops.keys():
                hops[parent] = hops[node] + 1
                queue.append(parent)
        return hops

    def units(self, entity: str, level: Level) -> dict[str, int]:
        ancestors = self.above(entity, level.link).items()
        return {
            unit: hops
            for unit, hops in ancestors
            if self.values[unit, "P31"] & {*level.classes}
        }

    def name(self, entity: str, *languages: str) -> str:
        candidates = (
            self.labels.get((entity, lang)) for lang in (*languages, "cs", "en")
        )
        return next(filter(None, candidates), entity)

    def record(self, entity: str, spec: Spec) -> tuple | None:
        """Return the entity's expected record for one of ``SPECS``, or None if it is filtered out."""
        classes = self.values[entity, "P31"]
        min_population = spec.filters.min_population
        all_classes = {
            ancestor
            for class_id in classes
            for ancestor in self.above(class_id, "P279")
        }
        root_names = [
            self.name(root) for root in spec.root_types if root in all_classes
        ]
        type_names = root_names if spec.root_types else sorted(map(self.name, classes))
        populations = [
            int(value) for value in self.values[entity, "P1082"] if value.isdigit()
        ]
        populations = [
            population
            for population in populations
            if population >= (min_population or 0)
        ]
        regions = [
            unit
            for unit in self.units(entity, LEVELS[0])
            if "Q1" in self.values[unit, "P17"]
        ]
        filters = [
            (spec.root_types, root_names),
            (min_population, populations),
            (spec.batch_level, regions),
        ]
        is_excluded = "Q1" not in self.values[entity, "P17"] or "Q19730508" in classes
        if is_excluded or any(
            is_enabled and not matches for is_enabled, matches in filters
        ):
            return None
        unit_names = [
            min(map(self.name, self.units(entity, level)), default=None)
            for level in LEVELS
        ]
        names = self.name(entity), self.name(entity, "de")
        return (
            entity,
            *names,
            next(iter(type_names), None),
            min(populations, default=None),
            *unit_names,
        )

    def records(self, spec: Spec) -> list[tuple]:
        return list(
            filter(None, (self.record(entity, spec) for entity in self.subjects))
        )
