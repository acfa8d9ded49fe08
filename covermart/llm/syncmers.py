"""Closed-syncmer document fingerprints, computed in pure Spark SQL without a shuffle.

A substring of length ``k`` is a closed syncmer if its first or last substring of length ``s`` has
the minimum hash (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection does not
depend on the surrounding text, so a passage has the same anchors wherever it appears, and two
texts that share ``2k - s - 1`` consecutive characters are guaranteed to share an anchor.

Short texts have too few anchors to estimate similarity, so their fingerprints also include all
their character shingles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from covermart.llm.documents import fixed_width_sql, let

_SHINGLE_CHARS = 4
_SHINGLE_MARK = "~"


@dataclass(frozen=True)
class Syncmers:
    """Column expressions for given lengths; about 2 in ``k - s + 1`` positions are anchors.

    Arguments are SQL expressions, usually column names. A null text is treated as empty and has no
    anchors. Any other text without a syncmer is its own anchor. Texts are never truncated.
    """

    k: int = 40
    s: int = 9

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("The inner length s must be positive and less than k.")

    def anchors(self, text: str) -> Column:
        """Return each syncmer's ``start``, ``end`` (0-based code points) and ``digest``, in order."""
        return expr(self._anchors(text))

    def fingerprint(self, text: str) -> Column:
        """Return the anchor digests in order, as space-separated hexadecimal numbers.

        If a text is too short to guarantee an anchor in each half, its shingle digests are
        appended, each prefixed with ``~``.
        """
        digests = f"transform({self._anchors(text)}, one -> hex(one.digest))"
        is_short = f"length({text}) BETWEEN 1 AND {2 * (2 * self.k - self.s - 1) - 1}"
        return expr(
            f"concat_ws(' ', {digests}, if({is_short}, {_shingles_sql(text)}, NULL))"
        )

    def shared_passages(self, text: str, other_text: str) -> Column:
        """Return the ``start``, ``other_start`` and ``length`` of each passage two texts share.

        Each anchor is matched with its first occurrence in the other text. Adjacent or overlapping
        matches with the same offset are merged into one passage.
        """
        all_anchors = (
            f"concat(transform({self._anchors(other_text)}, a -> {_anchor_with_side_sql('a', 0)}),"
            f" transform({self._anchors(text)}, a -> {_anchor_with_side_sql('a', 1)}))"
        )
        match = (
            "struct(run[0].start - a.start AS shift, a.start AS start, a.end AS end)"
        )
        passage = (
            "struct(run[0].start AS start, run[0].start + run[0].shift AS other_start,"
            " element_at(run, -1).end - run[0].start AS length)"
        )
        return expr(
            let(
                f"sort_array(transform(passages, run -> {passage}))",
                ranked=f"sort_array({all_anchors})",
                alike=_split_runs_sql(
                    "ranked", "ranked[i].digest != ranked[i - 1].digest"
                ),
                matches="sort_array(flatten(transform(filter(alike, run -> run[0].side = 0),"
                f" run -> transform(filter(run, a -> a.side = 1), a -> {match}))))",
                passages=_split_runs_sql(
                    "matches",
                    "matches[i].shift != matches[i - 1].shift"
                    " OR matches[i].start > matches[i - 1].end",
                ),
            )
        )

    def _anchors(self, text: str) -> str:
        return let(
            "CASE WHEN size(starts) > 0 OR chars = 0"
            f" THEN transform(starts, at -> {_anchor_sql('at', str(self.k))})"
            f" ELSE array({_anchor_sql('0', 'chars')}) END",
            wide=fixed_width_sql(f"nvl({text}, '')"),
            chars="int(length(wide) / 4)",
            starts=f"if(chars < {self.k}, array(), {self._starts()})",
        )

    def _starts(self) -> str:
        """Build SQL for the syncmer offsets in the fixed-width text ``wide`` of length ``chars``.

        The inner hashes are grouped into blocks of half a window. A window starting at a hash spans
        the entire next block, and a window ending at it spans the entire previous block, so the
        block minima prune most positions before any window is scanned.
        """
        window = self.k - self.s + 1
        block, remainder = divmod(window, 2)
        hashes = ", ".join(
            f"hash(substring(cut, {4 * n + 1}, {4 * self.s}))" for n in range(block)
        )
        offsets = ", ".join(map(str, range(block)))

        def starts_sql(sign: str, own_slice: str, far_slice: str, shift: int) -> str:
            neighbour_min = f"get(minima, b {sign} 1)"
            remaining_min = (
                f"least(array_min(slice(own, {own_slice})),"
                f" array_min(slice(get(blocks, b {sign} 2), {far_slice})))"
            )
            matches = f"filter(array({offsets}), j -> own[j] <= gate AND own[j] <= {remaining_min})"
            starts = let(
                f"transform({matches}, j -> b * {block} + j - {shift})",
                gate=neighbour_min,
            )
            return f"if(minima[b] <= {neighbour_min}, {starts}, array())"

        min_at_start = starts_sql(
            "+", f"j + 1, {block}", f"1, j + {remainder}", shift=0
        )
        min_at_end = starts_sql(
            "-", "1, j + 1", f"j + {2 - remainder}, {block}", shift=window - 1
        )
        return let(
            f"array_distinct(sort_array(filter(found, at -> at >= 0 AND at <= chars - {self.k})))",
            cuts=f"transform(sequence(1, length(wide) - {4 * self.s - 1}, {4 * block}),"
            f" at -> substring(wide, at, {4 * (block + self.s - 1)}))",
            blocks=f"transform(cuts, cut -> array({hashes}))",
            minima="transform(blocks, own -> array_min(own))",
            found=f"flatten(transform(blocks, (own, b) -> concat({min_at_start}, {min_at_end})))",
        )


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's ``text``.

    Rows are processed independently, so duplicate rows and equal texts get equal fingerprints, ids
    may be null, and empty input gives empty output. A null or empty text has an empty fingerprint.
    """
    return docs.withColumn("fingerprint", syncmers.fingerprint("text"))


def fingerprint_similarity(fingerprint: str, other_fingerprint: str) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchors, or 1 if both are empty.

    Shingles are included if both fingerprints have them.
    """

    def digests_sql(source: str, other: str) -> str:
        anchors = f"substring_index({source}, ' {_SHINGLE_MARK}', 1)"
        comparable = f"if(contains({other}, '{_SHINGLE_MARK}'), {source}, {anchors})"
        return f"transform(split({comparable}, ' '), digest -> xxhash64(digest))"

    return expr(
        let(
            "size(array_intersect(ours, theirs)) / size(array_union(ours, theirs))",
            ours=digests_sql(fingerprint, other_fingerprint),
            theirs=digests_sql(other_fingerprint, fingerprint),
        )
    )


def _anchor_sql(start: str, length: str) -> str:
    digest = f"shiftrightunsigned(xxhash64(substring(wide, 4 * {start} + 1, 4 * {length})), 24)"
    return f"struct({start} AS start, {start} + {length} AS end, {digest} AS digest)"


def _shingles_sql(text: str) -> str:
    """Build SQL for a text's prefixed shingle digests, including partial shingles at either end."""
    shingle = f"right(left({text} || repeat('\\n', {_SHINGLE_CHARS - 1}), upto), {_SHINGLE_CHARS})"
    return (
        f"array_distinct(transform(sequence(1, length({text}) + {_SHINGLE_CHARS - 1}),"
        f" upto -> '{_SHINGLE_MARK}' || hex(shiftrightunsigned(xxhash64({shingle}), 40))))"
    )


def _anchor_with_side_sql(anchor: str, side: int) -> str:
    return (
        f"struct({anchor}.digest AS digest, {side} AS side,"
        f" {anchor}.start AS start, {anchor}.end AS end)"
    )


def _split_runs_sql(items: str, split_condition: str) -> str:
    """Build SQL that splits an array into runs before each index ``i`` that meets the condition."""
    return let(
        "transform(heads, (head, n) ->"
        f" transform(sequence(head, nvl(get(heads, n + 1), size({items})) - 1), m -> {items}[m]))",
        heads=f"filter(transform({items}, (item, i) -> i), i -> i = 0 OR {split_condition})",
    )
