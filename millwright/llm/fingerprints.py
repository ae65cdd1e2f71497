"""Document fingerprints for diffing versions, using invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each distinct paragraph is hashed to a digest, which is inserted into one cell in each of the table's three rows. A cell
holds a count, the XOR of its digests and the XOR of their checksums. Subtracting the tables of two versions cancels any
number of shared paragraphs. A digest can be recovered from a pure cell (one holding a single digest), and removing it
from its other cells exposes more pure cells (Goodrich and Mitzenmacher, 2011). If this peeling stalls, the table was
too small for the difference, and decoding is retried with a larger one.

Everything runs as SQL array expressions within a row, so there is no shuffle. Public functions take column names;
private helpers take and return SQL strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

IBLT_ROWS = 3
# Cells per row of a stored fingerprint. Enough to decode a difference of up to about 70 paragraphs.
IBLT_WIDTH = 32
# Tables are sparse, so the cost of even the widest retry is bounded by the paragraph count.
RETRY_WIDTHS = [IBLT_WIDTH * 4**attempt for attempt in range(1, 13)]
# Peeling that needs more passes is treated as a decoding failure and also retried.
PEELING_PASSES = 24

DIFFERENCE_TYPE = "struct<removed: array<bigint>, added: array<bigint>, width: bigint, likeness: double>"


def paragraph_digests(text_col: str) -> Column:
    """Return the distinct 64-bit digests of the non-blank lines, after trimming whitespace."""
    return expr(_digests_sql(_quote_identifier(text_col)))


def fingerprint(text_col: str) -> Column:
    """Build a text's IBLT and serialize its non-empty cells to a string. Null text is treated as empty."""
    serialize_cell = "cell -> concat_ws(':', string(cell.place), string(cell.n), string(cell.digests), string(cell.checks))"
    return expr(
        f"concat_ws(' ', 'w{IBLT_WIDTH}', transform({_table(_digests_sql(_quote_identifier(text_col)), f'{IBLT_WIDTH}L')}, {serialize_cell}))"
    )


def diff_fingerprints(old_fingerprint_col: str, new_fingerprint_col: str) -> Column:
    """Return the difference between two stored fingerprints, or null if they are too small to decode it.

    The struct holds the `removed` and `added` digests, the table `width` that decoded them, and `likeness`: the Jaccard
    similarity of the two paragraph sets, defined as 1 when both are empty.
    """
    return expr(
        _decoded(
            _parse_fingerprint_sql(_quote_identifier(old_fingerprint_col)),
            _parse_fingerprint_sql(_quote_identifier(new_fingerprint_col)),
            f"{IBLT_WIDTH}L",
        )
    )


def reconcile(
    old_fingerprint_col: str,
    new_fingerprint_col: str,
    old_text_col: str,
    new_text_col: str,
) -> Column:
    """Run `diff_fingerprints`, retrying with progressively wider tables on failure. Only retries read the texts."""
    attempt = _decoded(
        _table("versions[0]", "wider"), _table("versions[1]", "wider"), "wider"
    )
    widths = ", ".join(f"{width}L" for width in RETRY_WIDTHS)
    retries = f"aggregate(array({widths}), cast(null AS {DIFFERENCE_TYPE}), (done, wider) -> coalesce(done, {attempt}))"
    version_digests = f"array({_digests_sql(_quote_identifier(old_text_col))}, {_digests_sql(_quote_identifier(new_text_col))})"
    return coalesce(
        diff_fingerprints(old_fingerprint_col, new_fingerprint_col),
        expr(_let_sql(retries, versions=version_digests)),
    )


def compare_versions(versions: DataFrame, old_col: str, *new_cols: str) -> DataFrame:
    """Fingerprint the text columns of each row and diff each of `new_cols` against `old_col`.

    Adds or replaces `<column>_fingerprint` for each text column and `<column>_change` (see `diff_fingerprints`) for
    each new one. Rows are compared independently, so duplicates are preserved and empty input gives empty output.
    Null text is treated as empty. A text of n paragraphs takes O(n log n) time, and its fingerprint size is bounded.
    """
    fingerprinted = versions.withColumns(
        {
            f"{text_col}_fingerprint": fingerprint(text_col)
            for text_col in (old_col, *new_cols)
        }
    )
    return fingerprinted.withColumns(
        {
            f"{text_col}_change": reconcile(
                f"{old_col}_fingerprint", f"{text_col}_fingerprint", old_col, text_col
            )
            for text_col in new_cols
        }
    )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _let_sql(body: str, **bindings: str) -> str:
    """Wrap `body` in let bindings that are each evaluated once. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _digests_sql(text: str) -> str:
    lines = rf"transform(split(coalesce({text}, ''), '\n'), line -> btrim(line, ' \t\u000B\u000C\r'))"
    return f"array_distinct(transform(array_remove({lines}, ''), paragraph -> xxhash64(paragraph)))"


def _checksum_sql(digest: str) -> str:
    return f"shiftrightunsigned(xxhash64({digest}), 16)"


def _cell_sql(index: str, count: str, digests: str, checksums: str) -> str:
    return f"named_struct('place', {index}, 'n', {count}, 'digests', {digests}, 'checks', {checksums})"


def _entries_sql(digests: str, sign: int, width: str) -> str:
    """Build the entries that insert or delete digests, one per digest and IBLT row. The hash is salted by width."""
    indices = (
        f"{row} * {width} + pmod(xxhash64(digest, {width} + {row}), {width})"
        for row in range(IBLT_ROWS)
    )
    cells = ", ".join(
        _cell_sql(index, str(sign), "digest", _checksum_sql("digest"))
        for index in indices
    )
    return f"flatten(transform({digests}, digest -> array({cells})))"


def _sum_entries_sql(entries: str) -> str:
    """Aggregate entries by cell index and drop empty cells. Uses integer sort keys, which sort faster than structs."""
    merged_cell = _cell_sql(
        "total.place",
        "total.n + one.n",
        "total.digests ^ one.digests",
        "total.checks ^ one.checks",
    )
    rest_of_run = "transform(sequence(bounds[run - 1], stop - 2), i -> ordered[i])"
    run_total = f"""CASE WHEN run = 0 THEN null
                         WHEN stop - bounds[run - 1] = 1 THEN ordered[stop - 1]
                         ELSE aggregate({rest_of_run}, ordered[stop - 1], (total, one) -> {merged_cell}) END"""
    sorted_keys = (
        "sort_array(transform(entries, (entry, i) -> shiftleft(entry.place, 32) | i))"
    )
    return _let_sql(
        f"filter(transform(bounds, (stop, run) -> {run_total}), cell -> cell.checks != 0 OR cell.digests != 0)",
        entries=entries,
        ordered=f"transform({sorted_keys}, sort_key -> entries[int(sort_key & 4294967295L)])",
        bounds="filter(sequence(0, size(ordered)), i -> NOT get(ordered, i).place <=> get(ordered, i - 1).place)",
    )


def _table(digests: str, width: str) -> str:
    return _sum_entries_sql(_entries_sql(digests, 1, width))


def _parse_fingerprint_sql(serialized: str) -> str:
    fields = f"transform(filter(split({serialized}, ' '), (part, i) -> i > 0), part -> split(part, ':'))"
    return f"transform({fields}, f -> {_cell_sql('bigint(f[0])', 'int(f[1])', 'bigint(f[2])', 'bigint(f[3])')})"


def _peel_table_sql(table: str, width: str) -> str:
    """Decode an IBLT into digests with count +1 and -1, plus any undecoded `cells`. Each pass peels all pure cells."""

    def state_sql(cells: str, removed: str, added: str, is_done: str) -> str:
        return f"named_struct('cells', {cells}, 'removed', {removed}, 'added', {added}, 'is_over', {is_done})"

    def pure_digests_sql(count: int) -> str:
        return f"array_distinct(filter(now.cells, c -> c.n = {count} AND c.checks = {_checksum_sql('c.digests')}).digests)"

    remaining_cells = _sum_entries_sql(
        f"concat(now.cells, {_entries_sql('gone', -1, width)}, {_entries_sql('come', 1, width)})"
    )
    next_state = state_sql(
        remaining_cells,
        "concat(now.removed, gone)",
        "concat(now.added, come)",
        "size(gone) + size(come) = 0",
    )
    peel_step = f"(now, pass) -> if(now.is_over, now, {_let_sql(next_state, gone=pure_digests_sql(1), come=pure_digests_sql(-1))})"
    empty_array = "cast(array() AS array<bigint>)"
    return f"aggregate(sequence(1, {PEELING_PASSES}), {state_sql(table, empty_array, empty_array, 'false')}, {peel_step})"


def _decoded(old_table: str, new_table: str, width: str) -> str:
    negated = f"transform({new_table}, cell -> {_cell_sql('cell.place', '-cell.n', 'cell.digests', 'cell.checks')})"
    return _let_sql(
        f"""if(size(peeled.cells) > 0, null, named_struct(
                'removed', sort_array(peeled.removed), 'added', sort_array(peeled.added), 'width', {width},
                'likeness', coalesce(try_divide(held - size(peeled.removed), held + size(peeled.added)), 1D)))""",
        old_table=old_table,
        held=f"aggregate(old_table, 0, (total, cell) -> total + cell.n) / {IBLT_ROWS}",
        peeled=_peel_table_sql(
            _sum_entries_sql(f"concat(old_table, {negated})"), width
        ),
    )
