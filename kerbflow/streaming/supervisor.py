"""Supervision of multiple streaming queries as a single job."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 0.5


class FeedFailedError(RuntimeError):
    """Raised when a supervised query fails, causing the others to be stopped."""

    def __init__(self, feed: str):
        super().__init__(
            f"feed '{feed}' failed; all other feeds were stopped and resume from their checkpoints"
        )
        self.feed = feed


def supervise(
    query_factories: Mapping[str, Callable[[], StreamingQuery]],
    on_poll: Callable[[str, StreamingQuery], None] | None = None,
) -> None:
    """Start the named queries and block until all of them have terminated.

    A query that terminates normally leaves the others running. A query failure, startup error or interrupt stops
    them all. `on_poll` is called periodically for each query, and once more after its last batch.

    Uses polling because `awaitAnyTermination` also returns for other jobs' queries in the same session.
    """
    with ExitStack() as cleanup:
        active_queries = {}
        for name, start_query in query_factories.items():
            active_queries[name] = query = start_query()
            if on_poll:
                cleanup.callback(on_poll, name, query)
            cleanup.callback(query.stop)

        while active_queries:
            for name, query in list(active_queries.items()):
                try:
                    if query.awaitTermination(_POLL_SECONDS / len(active_queries)):
                        del active_queries[name]
                except StreamingQueryException as error:
                    raise FeedFailedError(name) from error
                if on_poll:
                    on_poll(name, query)
