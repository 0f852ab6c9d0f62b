"""Expected results of the jobs that read the published mappings."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.brute_force.builds import by_source, distinct, words
from tests.brute_force.data import (
    BUILTIN_PREFIXES,
    group_by,
    is_iso_date,
    mapping_key,
    pieces,
    prefix,
    trim,
)


def is_within_edit_distance(a, b, max_edits):
    """Return whether the Levenshtein distance between `a` and `b` is at most `max_edits`."""
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def find_connected_components(edges):
    """Yield the node set of each connected component of an undirected graph."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        yield component


def votes(data, label):
    return Counter(term for _, term in data.claims[label])


def get_most_frequent(counts):
    return max(sorted(counts), key=counts.get)


def get_curie_maps_by_path(data):
    return {
        file.set_path: [e for e in file.curie_map or () if e]
        for file in data.published_files
    }


def validate_published_mappings(data):
    curie_maps = get_curie_maps_by_path(data)
    key_counts = Counter(
        (*mapping_key(row), row.object_label or "") for row in data.published_mappings
    )
    violations = Counter()
    for row in data.published_mappings:
        curie_prefix, _, local_id = row.object_id.partition(":")
        is_known_prefix = curie_prefix.lower() in BUILTIN_PREFIXES or curie_prefix in [
            e["prefix"] for e in curie_maps.get(row.set_path, ())
        ]
        rules = {
            "empty_label": row.subject_label == "",
            "padded_label": row.subject_label != trim(row.subject_label),
            "bad_curie": not (curie_prefix and local_id),
            "undeclared_prefix": curie_prefix and local_id and not is_known_prefix,
            "wrong_predicate": row.predicate_id != "skos:closeMatch",
            "wrong_justification": row.mapping_justification
            != "semapv:ManualMappingCuration",
            "bad_date": row.mapping_date and not is_iso_date(row.mapping_date),
            "repeated_key": key_counts[*mapping_key(row), row.object_label or ""] > 1,
        }
        violations.update(
            (row.set_path, row.subject_label, row.object_id, r)
            for r in rules
            if rules[r]
        )
    return [(*key, n) for key, n in violations.items()]


def expand_curies(data):
    curie_maps = get_curie_maps_by_path(data)
    for path, term in {
        (row.set_path, row.object_id) for row in data.published_mappings
    }:
        curie_prefix, colon, local_id = term.partition(":")
        candidates = [
            (e["expansion"], "header")
            for e in curie_maps.get(path, ())
            if e["prefix"] == curie_prefix
        ]
        candidates += [
            (data.canonical(curie_prefix), "registry"),
            (data.canonical(curie_prefix.lower()), "registry"),
        ]
        matches = [
            (expansion + local_id, origin)
            for expansion, origin in candidates
            if expansion and colon
        ]
        yield path, term, *(matches[0] if matches else (None, "missing"))


def standardize_curies(data):
    for term, n in Counter(row.object_id for row in data.published_mappings).items():
        curie_prefix, _, local_id = term.partition(":")
        if not (curie_prefix and local_id):
            yield term, None, "malformed", n
        elif curie_prefix.lower() not in data.vocabularies:
            yield term, None, "unknown", n
        else:
            standardized = f"{data.spelling(curie_prefix.lower())}:{local_id}"
            yield term, standardized, "ok" if standardized == term else "respelled", n


def ambiguous_labels(data):
    for label, claims in data.claims.items():
        for curie_prefix, prefix_claims in group_by(
            (c for c in claims if ":" in c[1]), lambda c: prefix(c[1])
        ).items():
            terms = sorted({term for _, term in prefix_claims})
            source_counts = Counter(source for source, _ in prefix_claims)
            if len(terms) > 1:
                yield label, curie_prefix, terms, len(source_counts), max(
                    source_counts.values()
                ) > 1


def consensus_mappings(data):
    for label in data.claims:
        counts = votes(data, label)
        top_votes, runner_up_votes, *_ = *sorted(counts.values(), reverse=True), 0
        yield label, get_most_frequent(
            counts
        ), top_votes, runner_up_votes, top_votes / counts.total()


def term_synonyms(data):
    labelled_rows = (row for row in data.published_mappings if row.subject_label)
    for term, rows in group_by(labelled_rows, lambda row: row.object_id).items():
        support = Counter(
            label for label, _ in {(row.subject_label, row.source_name) for row in rows}
        )
        yield term, get_most_frequent(support), sorted(
            support.keys() - {get_most_frequent(support)}
        ), len(by_source(rows))


def source_agreement(data):
    term_sets = defaultdict(lambda: defaultdict(set))
    for label, claims in data.claims.items():
        for source, term in claims:
            term_sets[source][label].add(term)
    for a, b in combinations(sorted(term_sets), 2):
        if shared := [
            (term_sets[a][label], term_sets[b][label])
            for label in term_sets[a].keys() & term_sets[b].keys()
        ]:
            n_equal = sum(x == y for x, y in shared)
            n_disjoint = sum(not x & y for x, y in shared)
            pairs_a, pairs_b = (
                {(label, t) for label, terms in term_sets[s].items() for t in terms}
                for s in (a, b)
            )
            jaccard = len(pairs_a & pairs_b) / len(pairs_a | pairs_b)
            yield a, b, len(shared), n_equal, len(
                shared
            ) - n_equal - n_disjoint, n_disjoint, jaccard


def source_trust(data):
    multi_source_claims = [
        claims
        for claims in data.claims.values()
        if len({source for source, _ in claims}) > 1
    ]
    trust = defaultdict(lambda: 1.0)
    for _ in range(10):
        beliefs = defaultdict(list)
        for claims in multi_source_claims:
            total = sum(trust[source] for source, _ in claims)
            for source, term in claims:
                beliefs[source].append(
                    sum(trust[s] for s, t in claims if t == term) / total
                )
        trust = {
            source: sum(scores) / len(scores) for source, scores in beliefs.items()
        }
    return [(source, len(beliefs[source]), score) for source, score in trust.items()]


def ontology_crosswalk(data):
    pairs = {
        pair
        for terms in data.terms_of.values()
        for pair in combinations(sorted(terms), 2)
    }
    for a, b in pairs:
        if ":" in a and ":" in b and prefix(a).lower() != prefix(b).lower():
            shared_labels = data.labels_of[a] & data.labels_of[b]
            all_labels = data.labels_of[a] | data.labels_of[b]
            yield a, b, len(shared_labels), len(shared_labels) / len(all_labels), min(
                shared_labels
            )


def mapping_components(data):
    edges = [
        (("label", label), ("term", t))
        for label, terms in data.terms_of.items()
        for t in terms
    ]
    for component in find_connected_components(edges):
        terms = sorted(name for kind, name in component if kind == "term")
        for term in terms:
            yield term, terms[0], len(terms), len(component) - len(terms)


def nearest_target_terms(data):
    nearest = {term: (0, term) for term in data.labels_of if term.startswith("XFAQ:")}
    previous = None
    while nearest != previous:
        previous = dict(nearest)
        for term, (hops, target) in previous.items():
            for neighbour in {
                neighbour
                for label in data.labels_of[term]
                for neighbour in data.terms_of[label]
            }:
                nearest[neighbour] = min(
                    nearest.get(neighbour, (hops + 1, target)), (hops + 1, target)
                )
    return [(term, target, hops) for term, (hops, target) in nearest.items()]


def label_typo_clusters(data):
    digit_groups = group_by(
        data.claims, lambda label: re.sub("[^0-9]", "", label)
    ).values()
    edges = [
        pair
        for labels in digit_groups
        for pair in combinations(labels, 2)
        if is_within_edit_distance(*pair, 1)
    ]
    for cluster in find_connected_components(edges):
        canonical_label = get_most_frequent(
            {
                label: len({source for source, _ in data.claims[label]})
                for label in cluster
            }
        )
        for label in cluster:
            yield label, canonical_label, len(cluster)


def similar_label_pairs(data):
    trigrams = {
        label: {label[i : i + 3] for i in range(len(label) - 2)}
        for label in data.claims
    }
    for a, b in combinations(sorted(label for label in trigrams if trigrams[label]), 2):
        intersection_size = len(trigrams[a] & trigrams[b])
        union_size = len(trigrams[a]) + len(trigrams[b]) - intersection_size
        if 5 * intersection_size >= 4 * union_size:
            yield a, b, intersection_size / union_size, bool(
                data.terms_of[a] & data.terms_of[b]
            )


def annotate_untagged_rows(data):
    for row in data.untagged:
        annotation = (None, "none")
        if row.label in data.claims:
            counts = votes(data, row.label)
            same_source_counts = {
                term: counts[term]
                for source, term in data.claims[row.label]
                if source == row.source_name
            }
            annotation = (
                (get_most_frequent(same_source_counts), "own_source")
                if same_source_counts
                else (get_most_frequent(counts), "other_source")
            )
        yield row.record_id, row.source_name, row.label, *annotation


def fuzzy_match_untagged(data):
    for label, n in Counter(
        row.label for row in data.untagged if row.label not in data.claims
    ).items():
        if candidates := [
            (2 - is_within_edit_distance(label, known_label, 1), known_label)
            for known_label in data.claims
            if is_within_edit_distance(label, known_label, 2)
        ]:
            distance, matched_label = min(candidates)
            yield label, matched_label, distance, get_most_frequent(
                votes(data, matched_label)
            ), n


def find_labels_in_text(data):
    phrases = group_by(
        data.published_mappings, lambda row: tuple(words(row.subject_label.lower()))
    )
    lengths = set(map(len, phrases)) - {0}
    for row in data.untagged:
        tokens = tuple(words(row.label))
        positions_by_phrase = defaultdict(list)
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in phrases:
                    positions_by_phrase[tokens[start : start + length]].append(
                        start + 1
                    )
        for phrase, positions in positions_by_phrase.items():
            terms = sorted({mapping.object_id for mapping in phrases[phrase]})
            yield row.record_id, " ".join(phrase), positions[0], len(positions), terms


def curation_backlog(data):
    for source, rows in by_source(
        row for row in data.untagged if row.label not in data.claims
    ).items():
        ranked = sorted(
            (
                -len({trim(row.study) for row in label_rows} - {""}),
                -len(label_rows),
                label,
                distinct(label_rows, "submitted_at")[0],
            )
            for label, label_rows in group_by(rows, lambda row: row.label).items()
        )
        for priority, (neg_studies, neg_records, label, first_seen) in enumerate(
            ranked[:50], 1
        ):
            yield source, priority, label, -neg_studies, -neg_records, first_seen


def study_coverage(data):
    fillable_ids = {row.record_id for row in data.untagged if row.label in data.claims}
    valid_rows = (
        row for row in data.records if trim(row.study) and trim(row.property_value)
    )
    for key, rows in group_by(
        valid_rows, lambda row: (row.source_name, trim(row.study))
    ).items():
        n_resolved = sum(
            any(data.resolve(uri).object_id for uri in pieces(r.semantic_tag))
            for r in rows
        )
        n_untagged = sum(not trim(row.semantic_tag) for row in rows)
        n_fillable = sum(row.record_id in fillable_ids for row in rows)
        n_unresolved = len(rows) - n_resolved - n_untagged
        yield *key, len(
            rows
        ), n_resolved, n_untagged, n_unresolved, n_fillable, n_resolved / len(rows)
