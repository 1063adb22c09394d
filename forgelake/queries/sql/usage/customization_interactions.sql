-- uses: current_records
WITH kinds AS (
    SELECT *, unnest(['skill', 'custom_agent', 'mcp', 'slash_cmd', 'plugin']) AS kind,
        unnest(['Skills', 'Custom agents', 'MCP servers', 'Slash commands', 'Plugins']) AS category
    FROM current_records
    WHERE report_type = 'enterprise'
), entries AS (
    SELECT *, generate_subscripts(list_at['totals_by_' || kind], 1) AS place FROM kinds
), named AS (
    SELECT report_day, category, text_at[format('totals_by_{0}[{1}].{0}', kind, place - 1)] AS name,
        sum(int_at[format('totals_by_{}[{}].interaction_count', kind, place - 1)])::BIGINT AS interactions
    FROM entries
    GROUP BY ALL
)
SELECT *, (sum(interactions) OVER (PARTITION BY report_day, category))::BIGINT AS category_interactions FROM named
