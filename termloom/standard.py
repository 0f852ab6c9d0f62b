"""Constants of the SSSOM/TSV mapping format, as used for mappings of free text."""

# Columns of a mapping file, in file order.
MAPPING_COLUMNS = (
    "subject_label",
    "subject_category",
    "predicate_id",
    "object_id",
    "object_label",
    "mapping_justification",
    "author_label",
    "mapping_date",
)

# Columns that uniquely identify a mapping. Authors and dates are aggregated by this key.
MAPPING_KEY = (
    "source_name",
    "subject_label",
    "subject_category",
    "object_id",
    "object_label",
)

# The same key for sources in the standard layout, which has no term labels.
STANDARD_KEY = MAPPING_KEY[:-1]

# Values shared by all curated text-to-term mappings.
PREDICATE = "skos:closeMatch"
JUSTIFICATION = "semapv:ManualMappingCuration"
SUBJECT_TYPE = "rdfs literal"

# Prefixes that the format predefines, so that a file need not declare them.
BUILTIN_PREFIXES = ("owl", "rdf", "rdfs", "semapv", "skos", "sssom", "xsd", "linkml")

FILE_SUFFIX = ".sssom.tsv"
