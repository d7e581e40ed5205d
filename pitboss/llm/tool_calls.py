"""Link tool calls of chats to their results, in an order that can be replayed.

Calls and results meet in a hash join on conversation, call id and turn of the call:
chats may use an id again, and a result belongs to the last call of its id before it.
A call that uses an earlier result names it as ``{"$result": "<call id>"}`` in its
arguments; such uses form a graph, which is peeled into levels: level 0 needs no result, and
level n only results of lower levels. Arguments are validated against the
parameters of their tool, and each linked call is written as canonical JSON: keys
sorted, no white space, and equal numbers written alike (``100``, ``1E2`` and ``100.0``
all as ``100``).

Only DataFrame and SQL functions run here, and no step gathers a conversation in
one place: sorting by conversation, level, turn and id gives the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss.llm.tables import by_size, stored

USES = r'"\$result"\s*:\s*"([^"]+)"'

#: JSON type names, and the types by which Spark reports such a value.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}
_KEY = ["conv_id", "call_id"]
#: A call: its id may stand for others at other turns. ``at`` is the turn as text, empty if NULL.
_CALL = [*_KEY, "at"]
_AT = "coalesce(cast(turn AS string), '')"


#: A string, a number, or what stands between them in JSON. Nothing here backtracks, so texts may be of any length.
JSON_PIECES = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E+-]*+|[^"0-9-]++'


def _number(written: Column) -> Column:
    """A JSON number in plain digits without needless zeros, or with an exponent where 38 digits can't hold it."""
    value = written.try_cast("double")
    plain = F.coalesce(*[F.when(d.cast("double") == value, d.cast("string")) for d in (written.try_cast(f"decimal(38,{n})") for n in (0, 18, 38))])
    plain = F.when(written.contains("E"), F.coalesce(plain, F.regexp_replace(written, r"\.0E", "E"))).otherwise(written)
    short = F.when(plain.contains(".") & ~plain.contains("E"), F.regexp_replace(plain, r"\.?0+$", "")).otherwise(plain)
    return F.when(short == "-0", "0").otherwise(short)


def with_plain_numbers(json: Column) -> Column:
    """JSON text, as Spark writes it, with equal numbers written alike. Strings stay as they are."""
    first = lambda piece: F.substring(piece, 1, 1)
    pieces = F.transform(F.regexp_extract_all(json, F.lit(JSON_PIECES), F.lit(0)), lambda p: F.when(first(p).rlike("[0-9-]"), _number(p)).otherwise(p))
    return F.when(json.rlike("[0-9][.E][0-9-]"), F.array_join(pieces, "")).otherwise(json)


def _in_turn(*then: str) -> list[Column]:
    """Sorts calls, and what refers to them, by turn. A call without a turn comes first, all else without one last."""
    return [F.when(F.col("turn").isNotNull(), 0).when(F.col("called"), -1).otherwise(1), F.col("turn"), *map(F.col, then)]


def _uses(known: DataFrame) -> DataFrame:
    """Each call with the calls whose results it uses (uses, uses_at): the last of that id before it, or else the next."""
    uses = known.select("conv_id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(USES), F.lit(1)))).alias("id"),
                        "turn", F.struct("call_id", "at").alias("user")).distinct()
    # in one turn, a call that uses its own id comes before the call, and other uses after it
    uses = uses.select("*", F.lit(False).alias("called"), F.when(F.col("user.call_id") == F.col("id"), 0).otherwise(2).alias("place"))
    given = known.select("conv_id", F.col("call_id").alias("id"), "turn", F.lit(None).cast(uses.schema["user"].dataType).alias("user"),
                         F.lit(True).alias("called"), F.lit(1).alias("place"), "at").distinct()
    by_id = Window.partitionBy("conv_id", "id").orderBy(*_in_turn("place"))
    backwards = Window.partitionBy("conv_id", "id").orderBy(*[c.desc() for c in _in_turn("place")])
    before, after = (F.last("at", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)) for w in (by_id, backwards))
    return (uses.unionByName(given, allowMissingColumns=True).withColumn("uses_at", F.coalesce(before, after))
            .where("not called and uses_at is not null")
            .select("conv_id", "user.call_id", "user.at", F.col("id").alias("uses"), "uses_at"))


def levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id, at and level of each call that uses results. One that can never run has level NULL.

    A use of a result that no call of the conversation gives holds nothing up. There
    are as many rounds as the longest chain of uses has calls.
    """
    edges = stored(_uses(calls.where("conv_id is not null and call_id is not null").withColumn("at", F.expr(_AT))))
    done, level = edges.select(*_CALL, F.lit(0).alias("level")).limit(0), 0
    while not edges.isEmpty():
        level += 1
        waiting = edges.select("conv_id", F.col("call_id").alias("uses"), F.col("at").alias("uses_at")).distinct()
        blocked = edges.join(waiting, ["conv_id", "uses", "uses_at"], "left_semi").select(*_CALL).distinct()
        ready = stored(edges.select(*_CALL).distinct().join(blocked, _CALL, "left_anti"))
        if ready.isEmpty():  # the rest wait for each other
            return done.union(edges.select(*_CALL, F.lit(None).cast("int")).distinct())
        done = done.union(ready.withColumn("level", F.lit(level)))
        edges = stored(edges.join(ready, _CALL, "left_anti"))
    return done


def placed_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Each result (conv_id, call_id, result) with the call it answers (at) and whether it is a further one.

    That is the last call of its id up to its turn; ``at`` is NULL if there is none.
    Further results follow the first one of their call and have no ``at`` either.
    """
    given = calls.select(*_KEY, "turn", F.lit(True).alias("called"), F.expr(_AT).alias("since")).distinct()
    known = results.select(*_KEY, "turn", F.lit(False).alias("called"), "content").distinct()
    by_id = Window.partitionBy(*_KEY).orderBy(*_in_turn(), F.col("called").desc())
    since = F.last("since", ignorenulls=True).over(by_id.rowsBetween(Window.unboundedPreceding, 0))
    order = F.row_number().over(Window.partitionBy(*_KEY, "since").orderBy(*_in_turn("content")))
    named = "conv_id is not null and call_id is not null"
    return (known.where(named).unionByName(given.where(named), allowMissingColumns=True).withColumn("since", since)
            .where("not called").withColumn("further", F.col("since").isNotNull() & (order > 1))
            .unionByName(known.where(f"not ({named})").withColumn("further", F.lit(False)), allowMissingColumns=True)
            .select(*_KEY, F.when(~F.col("further"), F.col("since")).alias("at"), "further", F.struct("turn", "content").alias("result")))


def _problems() -> str:
    """What is wrong with ``given`` (a map of the arguments) under ``parameters``, as an array of strings in order."""
    right = "CASE parameters[a.key].type " + " ".join(
        f"WHEN '{name}' THEN schema_of_variant(a.value) RLIKE '^{pattern}$'" for name, pattern in _TYPES.items()) + " ELSE true END"
    use = "schema_of_variant(a.value) RLIKE '^OBJECT<`?[$]result`?: STRING>$'"
    return f"""CASE WHEN given IS NULL THEN array('arguments are no JSON object') WHEN parameters IS NULL THEN array('unknown tool')
        ELSE array_sort(concat(
            transform(filter(map_entries(parameters), p -> p.value.required AND NOT map_contains_key(given, p.key)), p -> 'missing ' || p.key),
            transform(filter(map_entries(given), a -> NOT map_contains_key(parameters, a.key)), a -> 'unexpected ' || a.key),
            transform(filter(map_entries(given), a -> map_contains_key(parameters, a.key) AND NOT ({use}) AND NOT ({right})), a -> 'wrong type ' || a.key))) END"""


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Every call with its result, and every result without a call.

    ``calls`` has conv_id, turn, call_id, tool and arguments (JSON); ``results``
    conv_id, turn, call_id and content; ``tools`` a row for each parameter: tool,
    parameter, type (a JSON type) and required. Repeated rows count once. A call is
    linked with the first result from its turn on, before the next call of the same id;
    further results have rows of their own. A call or result without an id is
    linked with nothing.

    Returns conv_id, level, turn, call_id, tool, status (linked, unanswered, no
    call or further result), problems (NULL without a
    call) and message, the canonical JSON of call and result; a missing part has no key.
    """
    calls = calls.select("conv_id", "turn", "call_id", "tool", "arguments").distinct()
    parameters = (tools.where("tool is not null and parameter is not null")
                  .groupBy("tool", "parameter").agg(F.min(F.struct("type", "required")).alias("rule"))
                  .groupBy("tool").agg(F.map_from_entries(F.array_agg(F.struct("parameter", "rule"))).alias("parameters")))
    order = levels(calls)
    return (calls.withColumn("called", F.lit(True)).withColumn("at", F.expr(_AT)).join(placed_results(calls, results).hint("shuffle_hash"), _CALL, "full_outer")
            .join(order.withColumn("placed", F.lit(True)), _CALL, "left")
            .join(by_size(stored(parameters)), "tool", "left")
            .withColumn("value", F.try_parse_json("arguments"))
            .withColumn("given", F.expr("try_variant_get(value, '$', 'map<string,variant>')"))
            .select(
                "conv_id", F.when(F.col("placed"), F.col("level")).when(F.col("called"), 0).alias("level"),
                F.coalesce("turn", "result.turn").alias("turn"), "call_id", "tool",
                F.when(F.col("further"), "further result").when(F.col("called").isNull(), "no call").when(F.col("result").isNull(), "unanswered").otherwise("linked").alias("status"),
                F.when(F.col("called"), F.expr(_problems())).alias("problems"),
                with_plain_numbers(F.to_json(F.struct(F.col("value").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"),
                                                      F.col("result.content").alias("result")))).alias("message")))
