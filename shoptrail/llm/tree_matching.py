"""Page layout alignment by simple tree matching (Yang, 1991).

Two nodes match if they have the same tag and name and their parents match. Among the order-preserving pairings
of their children, dynamic programming finds the one that matches the most descendants.
"""

from collections import Counter

from shoptrail.llm.dom import Layout

# (matched node count, {left child index: (right child index, matching of their subtrees)})
type Matching = tuple[int, dict[int, tuple[int, Matching]]]


def match_trees(left: Layout, right: Layout) -> Matching:
    """Return a maximum matching of two trees. Children in a common prefix or suffix are paired without a search."""
    if left[:2] != right[:2]:
        return 0, {}
    left_nodes = left.children
    right_nodes = right.children
    min_len = min(len(left_nodes), len(right_nodes))
    prefix_len = next(
        (i for i in range(min_len) if left_nodes[i] != right_nodes[i]), min_len
    )
    suffix_len = next(
        (
            i
            for i in range(min_len - prefix_len)
            if left_nodes[-1 - i] != right_nodes[-1 - i]
        ),
        min_len - prefix_len,
    )
    common_pairs = [(i, i) for i in range(prefix_len)] + [
        (len(left_nodes) - i, len(right_nodes) - i) for i in range(1, suffix_len + 1)
    ]
    pairs = {
        i: (j, match_trees(left_nodes[i], right_nodes[j])) for i, j in common_pairs
    }
    middle_pairs = _align_children(
        left_nodes[prefix_len : len(left_nodes) - suffix_len],
        right_nodes[prefix_len : len(right_nodes) - suffix_len],
    )
    pairs |= {
        prefix_len + i: (prefix_len + j, submatching)
        for i, j, submatching in middle_pairs
    }
    return 1 + sum(submatching[0] for _, submatching in pairs.values()), pairs


def slot_names(layout: Layout, template: Layout) -> list[str]:
    """Return each node's slot name, in preorder. Corresponding nodes on the site's other pages get the same name.

    A matched node is named by the path of its template node. An unmatched node is named by its parent, its own tag
    and name, and its ordinal among unmatched siblings with that tag and name.
    """
    names = []

    def visit(node: Layout, name: str, matching: Matching) -> None:
        names.append(name)
        unmatched_counts = Counter()
        for position, child in enumerate(node.children):
            if position in matching[1]:
                template_position, submatching = matching[1][position]
                visit(child, f"{name}/{template_position}", submatching)
            else:
                unmatched_counts[child[:2]] += 1
                visit(
                    child,
                    f"{name}/{child.tag}.{child.name}#{unmatched_counts[child[:2]]}",
                    (0, {}),
                )

    visit(layout, "", match_trees(layout, template))
    return names


def _align_children(
    left_nodes: tuple[Layout, ...], right_nodes: tuple[Layout, ...]
) -> list[tuple[int, int, Matching]]:
    subtree_ids = {
        subtree: index for index, subtree in enumerate(dict.fromkeys(right_nodes))
    }
    matchings_by_subtree = {
        child: [match_trees(child, subtree) for subtree in subtree_ids]
        for child in dict.fromkeys(left_nodes)
    }
    matchings = [matchings_by_subtree[child] for child in left_nodes]
    right_ids = [subtree_ids[child] for child in right_nodes]
    dp = [[0] * (len(right_nodes) + 1) for _ in range(len(left_nodes) + 1)]
    for i in reversed(range(len(left_nodes))):
        row = dp[i]
        next_row = dp[i + 1]
        row_matchings = matchings[i]
        for j in reversed(range(len(right_nodes))):
            row[j] = max(
                next_row[j],
                row[j + 1],
                next_row[j + 1] + row_matchings[right_ids[j]][0],
            )
    pairs, i, j = [], 0, 0
    while dp[i][j]:
        submatching = matchings[i][right_ids[j]]
        if submatching[0] and dp[i][j] == dp[i + 1][j + 1] + submatching[0]:
            pairs.append((i, j, submatching))
            i, j = i + 1, j + 1
        elif dp[i][j] == dp[i + 1][j]:
            i += 1
        else:
            j += 1
    return pairs
