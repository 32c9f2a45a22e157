"""Shared fragments of the DuckDB reference SQL that tests compare queries with.

DuckDB's RE2 has no possessive quantifiers, so the DOCTYPE pattern is written
with plain ones; on valid input they match the same text.
"""

WS = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"
NON_WS = r"[^\s\p{Z}\x0b\x1c-\x1f\x85]"

DOCTYPE_RE = r"""(?is)\A\x{FEFF}?(?:\s+|<\?.*?\?>|<!--.*?-->)*<!DOCTYPE\s+((?:[^>\["']+|"[^"]*"|'[^']*')*)"""


def sql_quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


GATE = (
    "coalesce((contains(substring(content, 1, 500), '<!DOCTYPE') "
    "and contains(substring(content, 1, 500), 'OASIS')) "
    "or contains(substring(content, 1, 500), '<TEI') "
    "or contains(substring(content, 1, 500), '//NLM//DTD'), false)"
)

DOCTYPE = (
    "nullif(lower(regexp_replace(regexp_extract(content, "
    + sql_quote(DOCTYPE_RE)
    + ", 1), "
    + sql_quote(f"^{WS}+|{WS}+$")
    + ", '', 'g')), '')"
)

def root_of(d: str) -> str:
    return "nullif(regexp_extract(" + d + ", " + sql_quote(f"^{WS}*({NON_WS}+)") + ", 1), '')"


def family_of(d: str) -> str:
    return (
        f"case when contains({d}, 'dita') then 'dita' when contains({d}, 'docbook') then 'docbook' "
        f"when contains({d}, 'jats') then 'jats' when contains({d}, 'www.tei-c.org') then 'tei' "
        f"when contains({d}, 'html') then 'html' end"
    )

EXCLUSIONS = (
    "select distinct lower(regexp_replace(value, "
    + sql_quote(f"^{WS}+|{WS}+$")
    + ", '', 'g')) as root from excluded_roots "
    "where lower(regexp_replace(value, "
    + sql_quote(f"^{WS}+|{WS}+$")
    + ", '', 'g')) <> ''"
)


def norm_path(expr: str) -> str:
    return (
        "array_to_string(list_filter(string_split(" + expr + ", '/'), "
        "lambda s: s <> '' and s <> '.'), '/')"
    )


def parent_seg(expr: str) -> str:
    return f"coalesce(list_contains(string_split({expr}, '/'), '..'), false)"


CLASSIFIED = f"""
with src as (select * from repo_files),
typed as (
  select *, {GATE} as passes_gate, {DOCTYPE} as doctype from src
),
typed2 as (
  select *, {root_of('doctype')} as root, {family_of('doctype')} as family
  from typed
)
"""

XML_CANDIDATES = (
    CLASSIFIED
    + f""",
excl as ({EXCLUSIONS}),
cand as (
  select *,
    case when max_stars_repo_path is null then 'null_path'
         when max_stars_repo_name is null then 'null_repo'
         when starts_with(max_stars_repo_path, '/') then 'absolute_path'
         when {parent_seg('max_stars_repo_path')} or {parent_seg('max_stars_repo_name')}
              or {parent_seg('root')} then 'parent_segment' end as reason
  from typed2
  where passes_gate and family is not null and root not in (select root from excl)
),
accepted as (
  select *, {norm_path("'xml/' || family || '/' || root || '/' || max_stars_repo_name || '/' || max_stars_repo_path")} as corpus_path
  from cand where reason is null
),
corpus as (
  select * from accepted
  qualify row_number() over (partition by corpus_path order by shard desc, row_idx desc) = 1
)
"""
)
