WITH {{lineages}}
FROM lineages
