-- uses: dollars_per_war
SELECT * FROM dollars_per_war WHERE player_type = 'two_way' OR pa >= 100 OR ip >= 30
