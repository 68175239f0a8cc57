"""DataFrame-to-DataFrame steps of the plan and chat jobs.

``cleanse``    status of raw plan lines, header/blank/arity filters, binding, rejects
``reconcile``  merge, deduplication, duplicate counts, audits, date splits, typing
``curate``     typing of CSV-read feeds, preparation, completion, scrubbing
``roster``     routing of the mixed customer and state file
``enrich``     state and customer joins, SQL form over registered views
``report``     age report, ranking, protocol mix, sketches
``chat``       chat parsing, tokens, stop words, keyword aggregates, heavy hitters
``intent``     intent model learned from labelled turns
``joins``      measured broadcast and salted shuffle joins
"""
