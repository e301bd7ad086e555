"""Pipeline steps shared across jobs."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from casegraph.operators.records import RecordMapping
from casegraph.session import UsageError, submit
from casegraph.sources.feeds import read_feed
from casegraph.store import Load, Store

Step = Callable[[Load, str], object]


def replace_from_feed(
    store: Store, source_dir: str, mapping: RecordMapping
) -> DataFrame:
    """Load the mapping's source feed as a new version of its target set, and return that set."""
    feed = mapping.source or mapping.set_name
    store.replace(feed, mapping.apply(read_feed(store.spark, source_dir, feed)))
    return store.read(mapping.set_name)


def run_steps(
    store: Store,
    source_dir: str,
    steps: Mapping[str, Step],
    selected_names: Sequence[str],
) -> None:
    """Run the selected steps concurrently as separate loads, and commit them in the given order."""
    unknown = [name for name in selected_names if name not in steps]
    if unknown:
        raise UsageError(
            f"unknown load {', '.join(unknown)}; usage: loads={','.join(steps)} or any of them"
        )
    with store.loads(selected_names) as loads, ThreadPoolExecutor(len(steps)) as pool:
        for future in [
            submit(pool, store.spark, steps[name], load, source_dir)
            for name, load in loads.items()
        ]:
            future.result()
