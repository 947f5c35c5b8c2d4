"""The collector backend's streaming topology, from the binary topic to the derived tables and viewer feeds.

    topic records - ingest -+- branches      quarantine, debug_json, start_stop, log, metadata
                            +- spans -+- trees          lifecycle, tree
                                      +- event_lists    span_logs
                                      +- documents      documents
    trace snapshots - snapshots ------+- summaries      summary_feed, snapshot_quarantine

Each stage is a streaming query with its own checkpoint. It writes its changes to a staging directory using Spark's file
sink, and downstream stages read that directory as a stream. Any stage can therefore be stopped, or run in a separate
process, and catch up later.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame

from tracelake.functions.events import route_for_key
from tracelake.functions.sql import columns, literal, alias_exprs, union_by_name, when
from tracelake.operators import messages, routing, traces
from tracelake.operators.documents import MAX_DOCUMENT_BYTES
from tracelake.operators.events import event_lists, with_entry
from tracelake.operators.spans import LIFECYCLE_COLUMNS, select_facts
from tracelake.schema import EVENT_KEY, SPAN_KEY, TRACE_KEY
from tracelake.session import materialize, run_concurrently
from tracelake.sources.binary import DECODED_COLUMNS, decode_records
from tracelake.sources.snapshots import parse_snapshots
from tracelake.sources.store import Outputs, Table, write_tables
from tracelake.streaming import documents, profiles, summaries, trees
from tracelake.streaming.blocks import BLOCK
from tracelake.streaming.job import (
    StreamPipeline,
    StreamJob,
    stage_stream,
    create_foreach_batch_job,
    default_checkpoint_dir,
)

Publish = Callable[[str, DataFrame], object]


class Topology:
    """The backend tables in one output directory and the streaming stages that maintain them."""

    def __init__(self, outputs: Outputs) -> None:
        self.outputs = outputs

    def stages(
        self,
        topic_records: DataFrame,
        trace_snapshots: DataFrame | None = None,
        *,
        state_dir: str | None = None,
        keep_documents: bool = True,
        publish: Publish | None = None,
        max_document_bytes: int = MAX_DOCUMENT_BYTES,
    ) -> StreamPipeline:
        """Build the pipeline, with `sizes` as its result. Starting it with an empty `state_dir` rebuilds the tables.

        After each micro-batch, `publish` is called with the feed name ("documents" or "summaries") and its new
        messages. Delivery is at-least-once: a batch replayed after a crash publishes its messages again.
        """
        state_path = partial(
            "{}/{}".format, state_dir or default_checkpoint_dir(self.outputs)
        )
        ingest_stage, records = stage_stream(
            decode_records(topic_records.dropDuplicates(["record_id"])),
            state_path("ingest"),
        )
        layout = profiles.profile_layout(
            traces.PROFILE_EVENT_FACTS | profiles.COUNTS, "entry"
        )
        spans_stage, changes = stage_stream(
            layout.track(
                traces.prepare_summary_events(
                    with_entry(_extract_events(records)), "entry"
                )
            ),
            state_path("spans"),
        )
        source_stages = {"ingest": ingest_stage}
        parsed_snapshots = None
        if trace_snapshots is not None:
            deduped_snapshots = trace_snapshots.dropDuplicates(["snapshot_id"])
            source_stages["snapshots"], parsed_snapshots = stage_stream(
                parse_snapshots(deduped_snapshots, keep_metadata=True),
                state_path("snapshots"),
            )

        def make_publisher(
            feed: str, to_messages: Callable[[DataFrame], DataFrame]
        ) -> Callable[[DataFrame], object] | None:
            return publish and (
                lambda changed_df: publish(feed, to_messages(changed_df))
            )

        output_stages = {
            "trees": self._trees(changes, state_path("trees")),
            "event_lists": self._event_lists(changes, state_path("event_lists")),
            "summaries": summaries.summary_feed(
                changes,
                parsed_snapshots,
                self._own(),
                make_publisher("summaries", _to_summary_messages),
                state_path("summaries"),
            ),
        }
        if keep_documents:
            blocks = changes.selectExpr(*BLOCK, "new AS block")
            publish_documents = make_publisher("documents", _to_document_messages)
            output_stages["documents"] = documents.document_feed(
                blocks,
                blocks,
                self._own(),
                publish_documents,
                state_path("documents"),
                max_document_bytes,
            )
        intermediate_stages = {
            "branches": self._branches(records, state_path("branches")),
            "spans": spans_stage,
        }
        return StreamPipeline(
            [source_stages, intermediate_stages, output_stages], self.sizes
        )

    def lifecycles(self) -> DataFrame:
        """Return the current lifecycle record for each span."""
        return self.outputs.keyed("lifecycle", SPAN_KEY).read()

    def event_lists(self) -> DataFrame:
        """Return the numbered event list for each span that has reported."""
        return event_lists(
            self.outputs.keyed("span_logs", EVENT_KEY).read(), self.lifecycles()
        )

    def trees(self) -> DataFrame:
        """Return the nodes connected to ROOT, with their depth."""
        return trees.rooted(self.outputs.keyed("tree", SPAN_KEY).read())

    def summaries(self) -> DataFrame:
        """Return the current summary for each trace and `origin`."""
        return self.outputs.keyed("summary_feed", [*TRACE_KEY, "origin"]).read()

    def documents(self) -> DataFrame:
        """Return the pages of each trace's current document."""
        return self.outputs.grouped("documents", TRACE_KEY).read()

    def sizes(self) -> DataFrame:
        """Count the records in each topic output. Each event list or tree counts once, however many rows it has."""
        span_logs = self.outputs.keyed("span_logs", EVENT_KEY).read()
        # Read the JSON mirror as text (one message per line) to avoid an extra full scan for schema inference.
        output_dfs = {
            name: table.read()
            for name, table in _get_branch_tables(self.outputs, "text").items()
        } | {
            "lifecycle": self.lifecycles(),
            "span_logs": self.lifecycles()
            .filter("reports")
            .join(span_logs.select(*SPAN_KEY).distinct(), list(SPAN_KEY)),
            "tree": self.outputs.keyed("tree", SPAN_KEY)
            .read()
            .select(*TRACE_KEY)
            .distinct(),
            "summary": self.summaries().filter("origin = 'complete'"),
        }
        counts = (
            df.agg(*columns(output_name=literal(name), n_rows="count(*)"))
            for name, df in output_dfs.items()
        )
        return reduce(DataFrame.union, counts)

    def last_messages(self) -> DataFrame:
        """Return the latest message per trace and kind, with its parsed timestamps and event counts.

        `message_json` is null for multipart messages.
        """
        first_pages = self.documents().filter("part_no = 1")
        published_df = union_by_name(
            _to_document_messages(first_pages), _to_summary_messages(self.summaries())
        )
        # Parse only the leading fields, as the rest of the payload may exceed the JSON parser's limits.
        delimiter_expr = """IF(kind = 'document', ',"part":', ',"serviceNames":')"""
        header_expr = (
            f"concat(substring_index(message_json, {delimiter_expr}, 1), '}}')"
        )
        header_schema = "startTime bigint, endTime bigint, traceEventSummary struct<ERROR: bigint, ANOMALY: bigint>"
        output_exprs = alias_exprs(
            start_time="said.startTime",
            end_time="said.endTime",
            n_error="said.traceEventSummary.ERROR",
            n_anomaly="said.traceEventSummary.ANOMALY",
            message_json=when("n_parts = 1", "message_json"),
        )
        parsed_df = published_df.selectExpr(
            "*", f"from_json({header_expr}, '{header_schema}') AS said"
        )
        return parsed_df.selectExpr("trace_id", "kind", "partition_no", *output_exprs)

    def _own(self) -> Outputs:
        """Create a separate `Outputs` for the same directory, so a stage compacts only the tables it opened."""
        return Outputs(self.outputs.spark, self.outputs.path)

    def _branches(self, records: DataFrame, state_dir: str) -> StreamJob:
        tables = _get_branch_tables(outputs := self._own())

        def process_batch(decoded_df: DataFrame, batch_id: int) -> None:
            reason_expr = "IF(decoded, 'no_event', 'undecodable') AS reason"
            quarantine_df = (
                decoded_df.filter("event_kind IS NULL")
                .selectExpr("*", reason_expr)
                .drop("decoded", *DECODED_COLUMNS)
            )
            events = _extract_events(decoded_df)
            side_outputs = {
                "quarantine": quarantine_df,
                "debug_json": messages.to_debug_json(events),
            }
            write_tables(
                tables, routing.split_into_branches(events) | side_outputs, batch_id
            )

        return create_foreach_batch_job(
            records, outputs, process_batch, tables["quarantine"].read, state_dir
        )

    def _trees(self, changes: DataFrame, state_dir: str) -> StreamJob:
        outputs = self._own()
        lifecycle_table = outputs.keyed("lifecycle", SPAN_KEY)
        tree_table = outputs.keyed("tree", SPAN_KEY)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spans = materialize(batch_df)
            spans_with_events = spans.filter("n_events > 0").drop("n_children")
            write_tasks = partial(
                lifecycle_table.upsert, spans_with_events, batch_id
            ), partial(trees.upsert_nodes, tree_table, spans, batch_id)
            run_concurrently(outputs.spark, *write_tasks)

        current_spans = trees.current_spans(
            changes, select_facts("reports", *LIFECYCLE_COLUMNS)
        )
        return create_foreach_batch_job(
            current_spans, outputs, process_batch, tree_table.read, state_dir
        )

    def _event_lists(self, changes: DataFrame, state_dir: str) -> StreamJob:
        table = (outputs := self._own()).keyed("span_logs", EVENT_KEY)

        def process_batch(event_versions: DataFrame, batch_id: int) -> None:
            latest_events = event_versions.groupBy(*EVENT_KEY).agg(
                *columns(entry="max_by(piece.value.entry, piece.place)")
            )
            table.upsert(latest_events.select(*EVENT_KEY, "entry.*"), batch_id)

        is_new_version = (
            "array_contains(old.events.piece.place, event.piece.place) IS NOT TRUE"
        )
        new_versions = changes.selectExpr(
            *SPAN_KEY, f"inline(filter(new.events, event -> {is_new_version}))"
        )
        return create_foreach_batch_job(
            new_versions, outputs, process_batch, table.read, state_dir
        )


def _extract_events(records: DataFrame) -> DataFrame:
    return records.filter("event_kind IS NOT NULL").select(
        "record_id", "received_at", *DECODED_COLUMNS
    )


def _get_branch_tables(
    outputs: Outputs, mirror_format: str = "json"
) -> dict[str, Table]:
    tables = {name: outputs.table(name) for name in ("quarantine", *routing.BRANCHES)}
    return tables | {
        "debug_json": outputs.table("debug_json", file_format=mirror_format)
    }


def _to_messages(df: DataFrame, **content: str) -> DataFrame:
    return df.selectExpr(
        "trace_id", *alias_exprs(partition_no=route_for_key("trace_id"), **content)
    )


def _to_document_messages(pages: DataFrame) -> DataFrame:
    return _to_messages(
        pages, kind="'document'", n_parts="n_parts", message_json="document_json"
    )


def _to_summary_messages(feed: DataFrame) -> DataFrame:
    return _to_messages(feed, kind="origin", n_parts="1L", message_json="summary_json")
