"""Detect benchmark contamination in pure Spark SQL, even when numbers, names or units differ.

Documents and benchmark items are converted to templates, replacing each number, name and unit with
a typed placeholder (a slot). Sliding windows of template tokens (n-grams) are then hash-joined. The
matches in an alignment count only if its slot substitutions are consistent: a value must have the
same replacement everywhere.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.corpus import document_key, drop_flagged_documents
from tripledger.operators.groups import GroupTable
from tripledger.scratch import Workspace, materialize

# Spelled-out numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and others.
UNITS = """
mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
centimeters centimetre centimetres inch inches ft foot feet yard yards mile miles
mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
$ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees
% percent degree degrees mph kph watt watts volt volts
""".split()

# Common words that are capitalized at the start of a sentence and must not be treated as names.
SENTENCE_STARTERS = """
After All An And Are As At Before But By Calculate Can Did Do Does During Each Every Find For From
Given He Her His How If In Is It Its No Not Now Of On Or Our She Since So Some Suppose That The
Their Then There These They This Those To Was We Were What When Where Which While Who Why With You
""".split()

_WORD_CHARACTER = r"[\p{L}\p{M}]"
_NON_NAME_PATTERN = "|".join(
    SENTENCE_STARTERS + [word.title() for word in NUMBER_WORDS]
)
_NAME_PART_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{_NON_NAME_PATTERN})(?!{_WORD_CHARACTER})){_WORD_CHARACTER}++"

# A name is up to three capitalized words. Names are wrapped in markers before lowercasing.
_NAME_PATTERN = rf"(?=\p{{Lu}})(?<!{_WORD_CHARACTER}){_NAME_PART_PATTERN}(?: {_NAME_PART_PATTERN}){{0,2}}"
_NAME_MARKER = "\x01"

# A word, a marked name, a number, or a currency or percent sign.
_TOKEN_PATTERN = rf"{_WORD_CHARACTER}++|{_NAME_MARKER}[^{_NAME_MARKER}]++{_NAME_MARKER}|\d(?:[\d.,]*\d)?|[$€£¥%]"

# Template codes for the slot types. All other tokens are encoded as their hash.
NUMBER, NAME, UNIT = 1, 2, 3


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows span `window` tokens, or the whole item if it is shorter. Items with fewer than
    `shortest_item` tokens are indistinguishable from ordinary text and are skipped. Consistent
    windows must cover at least `enough_tokens` tokens or an `enough_share` fraction of the item. An
    alignment has consistency 1 if its slot values map one-to-one; each extra pairing lowers it.

    The benchmark is broadcast in batches of about `broadcast_tokens` tokens, so repeated passages
    in the corpus cannot cause skew. With multiple batches, documents are first prefiltered to those
    sharing a window with any item, in a single pass using a Bloom filter of at most `filter_cells`
    64-bit blocks. Neither setting affects the result.
    """

    window: int = 8
    shortest_item: int = 4
    enough_tokens: int = 13
    enough_share: float = 0.5
    min_consistency: float = 0.8
    broadcast_tokens: int = 250_000
    filter_cells: int = 1 << 20


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document and matching `benchmark` item (`item_id`, `text`).

    The output columns are `document`, `doc_id`, `item_id`, `matched_tokens`, `coverage` (the
    fraction of item tokens matched) and `reparameterised` (whether any slot value differs).
    Punctuation and whitespace are ignored, and all-uppercase or all-lowercase copies also match.

    Null and empty texts never match on either side, and long texts are not truncated. IDs may be
    null. Rows are deduplicated by ID and text, and other columns are ignored. The result is empty
    if either input is empty.
    """
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    # Names are undetectable in case-folded copies, so also match variants without name slots.
    variants = F.explode(
        F.array_distinct(F.array("text", F.lower("text"), F.lower(F.upper("text"))))
    )
    items = _build_templates(
        benchmark.select(item_key, variants.alias("text")).distinct(), "item"
    )
    texts = documents.select(document_key(), "text")

    with Workspace(documents.sparkSession) as workspace:
        token_count = F.size("tokens")
        items = workspace.store(items.filter(token_count >= rules.shortest_item))
        items = items.withColumn("width", F.least(token_count, F.lit(rules.window)))
        total_tokens, widths = items.agg(
            F.sum(token_count), F.collect_set("width")
        ).first()
        num_batches = (total_tokens or 0) // rules.broadcast_tokens + 1
        if num_batches > 1:
            candidates = _find_candidate_documents(
                _build_probe_windows(texts, widths),
                _build_windows(items),
                rules,
                workspace,
            )
            texts = workspace.store(texts.join(candidates, "document", "left_semi"))
        probes = _build_probe_windows(texts, widths or [rules.window])
        results = []
        for batch_id in range(num_batches):
            batch_items = items.filter(
                F.pmod(F.xxhash64("item"), F.lit(num_batches)) == batch_id
            )
            results.append(
                materialize(
                    _verify_item_matches(
                        _match_windows(probes, _build_windows(batch_items)), rules
                    )
                )
            )
    return reduce(DataFrame.unionByName, results)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents flagged by `find_contamination`, leaving the remaining rows unchanged."""
    return drop_flagged_documents(
        documents, find_contamination(documents, benchmark, rules)
    )


def _template_code(token: Column) -> Column:
    return (
        F.when(token.startswith(_NAME_MARKER), NAME)
        .when(token.between("0", ":") | token.isin(NUMBER_WORDS), NUMBER)
        .when(token.isin(UNITS), UNIT)
        .otherwise(F.xxhash64(token))
    )


def _is_slot(code: Column) -> Column:
    return code.isin(NUMBER, NAME, UNIT)


def _build_templates(texts: DataFrame, key_col: str) -> DataFrame:
    """Split each text into lowercase `tokens` and encode them as a `template`."""
    sanitized = F.replace(
        F.coalesce("text", F.lit("")), F.lit(_NAME_MARKER), F.lit(" ")
    )
    marked = F.regexp_replace(
        sanitized, _NAME_PATTERN, f"{_NAME_MARKER}$0{_NAME_MARKER}"
    )
    tokens = F.regexp_extract_all(F.lower(marked), F.lit(_TOKEN_PATTERN), 0)
    # Use a generator to force a single evaluation; the optimizer would inline a plain expression.
    tokenized = texts.select(key_col, F.explode(F.array(tokens)).alias("tokens"))
    return tokenized.withColumn(
        "template", F.explode(F.array(F.transform("tokens", _template_code)))
    )


def _build_windows(templates: DataFrame) -> DataFrame:
    """Return one row per sliding window of `width` tokens, with its position `at` and join `key`.

    Windows that are mostly slots, such as table rows, would all match each other. They are keyed
    by token values instead, so they only match exact copies.
    """
    last_start = F.size("template") - F.col("width") + 1
    windows = templates.withColumn(
        "at", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    )
    codes = F.slice("template", "at", "width")
    non_slot_codes = reduce(F.array_remove, (NUMBER, NAME, UNIT), codes)
    tokens = F.slice("tokens", "at", "width")
    use_template_key = 3 * F.size(non_slot_codes) >= F.col("width")
    return windows.withColumn(
        "key", F.when(use_template_key, F.xxhash64(codes)).otherwise(F.xxhash64(tokens))
    )


def _build_probe_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Build document windows for every window width used by the benchmark items."""
    return _build_windows(
        _build_templates(texts, "document").withColumn(
            "width", F.explode(F.lit(widths))
        )
    )


def _find_candidate_documents(
    probes: DataFrame, item_windows: DataFrame, rules: MatchRules, workspace: Workspace
) -> DataFrame:
    """Return the distinct `document` keys that share a window with any benchmark item.

    Each item window key sets four bits in one block of a Bloom filter. Only probes that pass the
    filter are shuffled for the exact key join.
    """
    block = F.pmod("key", F.lit(rules.filter_cells)).alias("cell")
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(key, {shift}) & 63))")
        for shift in range(40, 64, 6)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    with Workspace(workspace.spark) as temp_workspace:
        keys = temp_workspace.store(item_windows.select("key").distinct())
        bloom = keys.groupBy(block).agg(F.bit_or(mask).alias("bits"))
        joined = probes.select("document", "key", block).join(
            F.broadcast(bloom), "cell"
        )
        bloom_hits = joined.filter(F.col("bits").bitwiseAND(mask) == mask).select(
            "document", "key"
        )
        bloom_hits = temp_workspace.store(bloom_hits)
        matched_keys = (
            bloom_hits.groupBy("key").agg(F.count("*").alias("load")).join(keys, "key")
        )
        matches = GroupTable(matched_keys, "key", store=temp_workspace.store).attach_to(
            bloom_hits
        )
        return workspace.store(matches.select("document").distinct())


def _match_windows(probes: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join windows on `key`, returning each token's item position (`place`) and `slot`, if any."""
    item_index = item_windows.select(
        "key",
        "item",
        F.xxhash64("tokens").alias("form"),
        F.size("tokens").alias("length"),
        F.col("at").alias("item_at"),
        F.slice("tokens", "at", "width").alias("originals"),
    )
    matched = probes.join(F.broadcast(item_index), "key").select(
        "*", F.posexplode("originals").alias("step", "original")
    )
    token_index = F.col("at") + F.col("step") - 1
    slot = F.struct("original", F.col("tokens")[token_index].alias("value"))
    return matched.select(
        "document",
        "item",
        "form",
        "length",
        (F.col("at") - F.col("item_at")).alias("shift"),
        (F.col("item_at") + F.col("step")).alias("place"),
        F.when(_is_slot(F.col("template")[token_index]), slot).alias("slot"),
    )


def _verify_item_matches(matches: DataFrame, rules: MatchRules) -> DataFrame:
    """Filter by slot consistency and coverage, keeping the best match per document and item."""
    variant_cols = ["document", "item", "form", "length"]
    alignments = matches.groupBy(*variant_cols, "shift").agg(
        F.collect_set("place").alias("places"), F.collect_set("slot").alias("slots")
    )
    min_distinct_values = F.least(
        F.size(F.array_distinct("slots.original")),
        F.size(F.array_distinct("slots.value")),
    )
    has_changed_slot = F.exists("slots", lambda slot: slot["original"] != slot["value"])
    variant_scores = (
        alignments.filter(
            min_distinct_values >= rules.min_consistency * F.size("slots")
        )
        .groupBy(*variant_cols)
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias(
                "matched_tokens"
            ),
            F.bool_or(has_changed_slot).alias("reparameterised"),
        )
        .withColumn("coverage", F.col("matched_tokens") / F.col("length"))
    )
    meets_threshold = (F.col("matched_tokens") >= rules.enough_tokens) | (
        F.col("coverage") >= rules.enough_share
    )
    best_score = F.max(F.struct("coverage", "matched_tokens", "reparameterised")).alias(
        "best"
    )
    best_matches = (
        variant_scores.filter(meets_threshold)
        .groupBy("document", "item")
        .agg(best_score)
    )
    return best_matches.select("document", "document.doc_id", "item.item_id", "best.*")
