SELECT count(*) AS n FROM forum_comments WHERE author = 'Brindle_Voxmoth'
