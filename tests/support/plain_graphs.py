"""Brute-force reference implementations of connected components and greedy maximum coverage."""

from collections.abc import Hashable, Iterable, Iterator, Mapping


def merge_overlapping_groups(groups: Iterable[Iterable[Hashable]]) -> list[set]:
    """Merge groups that share a member until all groups are disjoint."""
    components = []
    for group in map(set, groups):
        overlapping = [component for component in components if component & group]
        components = [
            component for component in components if not component & group
        ] + [group.union(*overlapping)]
    return components


def greedy_max_coverage(
    products_by_location: Mapping[tuple, set], max_picks: int
) -> Iterator[tuple]:
    """Yield the pick number, location, newly covered product count and cumulative count for each greedy pick."""
    covered = set()
    for pick_no in range(1, max_picks + 1):
        negative_gain, location = min(
            (-len(products - covered), location)
            for location, products in products_by_location.items()
        )
        if not negative_gain:
            return
        covered |= products_by_location[location]
        yield pick_no, *location, -negative_gain, len(covered)
