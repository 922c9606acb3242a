"""Count the entities and subclasses under every class of a hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from placeloom.operators.graph import facts
from placeloom.operators.reachability import label_hierarchy
from placeloom.storage.scratch import materialize
from placeloom.vocabulary import INSTANCE_OF, SUBCLASS_OF


def class_instance_counts(triples: DataFrame) -> DataFrame:
    """Count the direct instances, distinct transitive instances and subclasses of each class.

    Counts are aggregated over interval labels, which avoids computing the transitive closure.
    """
    edges = facts(triples, SUBCLASS_OF)
    instances = facts(triples, INSTANCE_OF)
    class_refs = instances.select("o", "s").union(
        edges.selectExpr("explode(array(s, o))", "NULL")
    )
    direct_counts = (
        class_refs.groupBy("o").agg(count_distinct("s")).toDF("node", "direct_count")
    )
    classes = materialize(direct_counts)
    member_rows = instances.selectExpr("'entity ' || s", "1L", "0L", "o").union(
        classes.selectExpr("'class ' || node", "0L", "1L", "node")
    )
    members = member_rows.toDF("item", "entities", "classes", "node")
    labels = label_hierarchy(edges, classes.select("node"))
    return classes.join(
        labels.totals_below(members, ["entities", "classes"]), "node"
    ).selectExpr(
        "node AS class_id",
        "direct_count",
        "entities AS total_count",
        "classes - 1 AS subclass_count",
    )
